-- uses: site_measures, climate_measures
SELECT site_no, wave, measure, CASE WHEN count(value) = count(found) THEN avg(value) END AS value,
       count(found) AS n_layers
FROM (SELECT *, unnest([1, 2]) AS wave FROM site_measures)
LEFT JOIN (
    SELECT *, CASE WHEN clim_year BETWEEN 1951 AND 1970 THEN 1 WHEN clim_year IS NULL THEN 2 END AS wave
    FROM climate_measures
) USING (measure, wave, ix, iy)
GROUP BY site_no, wave, measure
