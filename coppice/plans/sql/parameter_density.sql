WITH scales AS (
    SELECT model_id, parameter, min(value) AS low, max(value) AS high, stddev_samp(value) AS sd,
           quantile_cont(value, 0.75) - quantile_cont(value, 0.25) AS iqr,
           0.9 * if(iqr = 0, sd, least(sd, iqr / 1.34)) * pow(count(*), -0.2) AS bandwidth
    FROM model_draws
    WHERE site_no IS NULL
    GROUP BY model_id, parameter
    HAVING low < high
), grid AS (
    SELECT *, low + (high - low) * (point - 1) / 99 AS x
    FROM (SELECT *, unnest(range(1, 101))::INT AS point FROM scales)
)
SELECT model_id, parameter, point, x, bandwidth,
       avg(exp(-pow((x - value) / bandwidth, 2) / 2) / bandwidth / sqrt(2 * pi())) AS density
FROM grid
JOIN model_draws USING (model_id, parameter)
WHERE site_no IS NULL
GROUP BY ALL
