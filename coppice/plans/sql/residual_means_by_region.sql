-- uses: visit_residuals, reporting_regions
SELECT model_id, region, count(*) AS n_rows, avg(residual) AS mean_residual,
       avg(residual) - 1.96 * stddev_samp(residual) / sqrt(count(*)) AS lower95,
       avg(residual) + 1.96 * stddev_samp(residual) / sqrt(count(*)) AS upper95
FROM visit_residuals
LEFT JOIN reporting_regions USING (site_no)
GROUP BY ALL
