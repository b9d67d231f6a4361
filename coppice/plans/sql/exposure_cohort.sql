-- uses: plot_diversity, visit_metadata, host_plots
SELECT site_no, plot_no, wave,
       CASE WHEN dieback = 'Present' THEN 'Present' WHEN ash_present THEN 'NotPresent' ELSE 'NoAsh' END AS exposure,
       exposure <> 'NoAsh' AS ash, (day_of_year - 200) / 30 AS yday,
       least(forb_cover / 100, 1) AS prop_forb, least(fern_cover / 100, 1) AS prop_fern,
       least(grass_cover / 100, 1) AS prop_grass, least(wood_cover / 100, 1) AS prop_wood
FROM plot_diversity
JOIN visit_metadata USING (site_no, plot_no, wave)
LEFT JOIN host_plots USING (site_no, plot_no)
WHERE dieback IS NOT NULL AND site_no IN (SELECT site_no FROM host_plots)
