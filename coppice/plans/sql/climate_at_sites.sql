-- uses: site_measures, climate_measures
SELECT site_no, measure, clim_year, value
FROM site_measures
JOIN (SELECT DISTINCT measure, clim_year FROM climate_measures WHERE clim_year IS NOT NULL) USING (measure)
LEFT JOIN climate_measures USING (measure, clim_year, ix, iy)
