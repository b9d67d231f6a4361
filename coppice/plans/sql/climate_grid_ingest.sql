SELECT variable, clim_year, season, count(*) AS n_cells, count(*) - count(kept) AS n_missing,
       (SELECT count(DISTINCT (ix, iy)) FROM climate_grid) - count(*) AS n_absent,
       min(kept) AS min_value, avg(kept) AS mean_value, max(kept) AS max_value
FROM (SELECT *, CASE WHEN isfinite(value) THEN value END AS kept FROM climate_grid)
GROUP BY variable, clim_year, season
