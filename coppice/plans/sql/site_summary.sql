-- uses: visit_metadata, site_richness, site_indicator_richness
SELECT site_no, wave, count(DISTINCT plot_no) AS n_plots, avg(day_of_year) AS day_of_year,
       count(*) FILTER (dieback = 'Present') / count(DISTINCT plot_no) AS prevalence,
       species_rich, awi_rich, awi_region
FROM visit_metadata
JOIN site_richness USING (site_no, wave)
JOIN site_indicator_richness USING (site_no, wave)
JOIN site_register USING (site_no)
GROUP BY ALL
