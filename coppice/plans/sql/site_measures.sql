-- Every placed site once for each measure.
-- uses: site_points
SELECT site_no, ix, iy, unnest(['winter_rainfall', 'summer_rainfall', 'winter_tasmin', 'summer_tasmax']) AS measure
FROM site_points
