-- uses: climate_normals
SELECT site_no, wave, (winter_rainfall - 300) / 100 AS winter_rainfall, (summer_rainfall - 250) / 100 AS summer_rainfall,
       winter_tasmin - 1 AS winter_tasmin, summer_tasmax - 19 AS summer_tasmax
FROM climate_normals
