-- uses: plot_diversity, stems_harmonised, visit_dates
SELECT site_no, wave, count(*) AS n_visits, count(species_rich) AS n_flora, count(stems) AS n_stems,
       count(visit_date) AS n_dated, count(species_rich) FILTER (visit_date IS NULL) AS n_flora_undated,
       count(stems) FILTER (species_rich IS NULL) AS n_stems_without_flora
FROM plot_diversity
FULL JOIN (SELECT DISTINCT site_no, plot_no, wave, true AS stems FROM stems_harmonised) USING (site_no, plot_no, wave)
FULL JOIN visit_dates USING (site_no, plot_no, wave)
GROUP BY ALL
