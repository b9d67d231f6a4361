-- uses: model_rows
SELECT response, wave, count(*) AS n_rows, count(DISTINCT site_no) AS n_sites, avg(observation) AS mean_y,
       stddev_samp(observation) AS sd_y, median(observation) AS median_y,
       count(*) FILTER (abs(observation) < 1e-9) AS n_zero
FROM (SELECT *, y / coalesce(trials, 1) AS observation FROM model_rows)
GROUP BY ALL
