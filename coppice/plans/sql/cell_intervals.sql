-- uses: cell_predictions
SELECT model_id, wave, exposure, deer, response, count(*) AS n_draws,
       quantile_cont(expected, 0.025) AS lower95, quantile_cont(expected, 0.17) AS lower66,
       median(expected) AS median,
       quantile_cont(expected, 0.83) AS upper66, quantile_cont(expected, 0.975) AS upper95
FROM cell_predictions
GROUP BY ALL
