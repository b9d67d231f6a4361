-- uses: site_summary, host_plots, deer_ratings
SELECT site_no, wave, prevalence, (day_of_year - 200) / 30 AS yday, deer_rank, species_rich, awi_rich, awi_region
FROM site_summary
LEFT JOIN deer_ratings USING (site_no)
WHERE site_no IN (SELECT site_no FROM host_plots)
