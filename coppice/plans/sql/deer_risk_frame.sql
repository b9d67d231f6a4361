-- uses: plot_diversity, visit_metadata, deer_ratings
SELECT site_no, plot_no, wave, ['1971', '2001', '2022'][wave] AS wave_label, site_no || '_' || plot_no AS plot_id,
       (day_of_year - 200) / 30 AS yday, deer, deer_rank
FROM plot_diversity
LEFT JOIN visit_metadata USING (site_no, plot_no, wave)
JOIN deer_ratings USING (site_no)
