-- uses: visit_residuals, reporting_regions
WITH fenced AS (
    SELECT *, quantile_cont(residual, 0.25) OVER site AS q1, quantile_cont(residual, 0.75) OVER site AS q3
    FROM visit_residuals
    WINDOW site AS (PARTITION BY model_id, site_no)
), judged AS (
    SELECT *, greatest(q1 - residual, residual - q3) > 1.5 * (q3 - q1) + 1e-9 AS outlier FROM fenced
)
SELECT model_id, site_no, region, count(*) AS n_rows, q1, median(residual) AS median, q3,
       min(residual) FILTER (NOT outlier) AS whisker_low, max(residual) FILTER (NOT outlier) AS whisker_high,
       count(*) FILTER (outlier) AS n_outliers
FROM judged
LEFT JOIN reporting_regions USING (site_no)
GROUP BY ALL
