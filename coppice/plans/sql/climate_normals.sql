-- The normals of all three waves, with a column per measure.
-- uses: climate_fixed_normals, climate_trailing_normals
SELECT site_no, wave,
       max(value) FILTER (measure = 'winter_rainfall') AS winter_rainfall,
       max(value) FILTER (measure = 'summer_rainfall') AS summer_rainfall,
       max(value) FILTER (measure = 'winter_tasmin') AS winter_tasmin,
       max(value) FILTER (measure = 'summer_tasmax') AS summer_tasmax
FROM (
    SELECT site_no, wave, measure, value FROM climate_fixed_normals
    UNION ALL SELECT site_no, 3, measure, value FROM site_points LEFT JOIN climate_trailing_normals USING (site_no)
)
GROUP BY ALL
