-- The grid rows of the four measures.
SELECT measure, clim_year, ix, iy, CASE WHEN isfinite(value) THEN value END AS value, true AS found
FROM climate_grid
JOIN (
    VALUES ('winter_rainfall', 'rainfall', 1), ('summer_rainfall', 'rainfall', 3),
           ('winter_tasmin', 'tasmin', 1), ('summer_tasmax', 'tasmax', 3)
) measures (measure, variable, season) USING (variable, season)
