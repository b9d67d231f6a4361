WITH ranked AS (
    SELECT model_id, parameter, chain, count(*) OVER (PARTITION BY model_id, parameter) AS n,
           rank() OVER (PARTITION BY model_id, parameter ORDER BY value)
               + (count(*) OVER (PARTITION BY model_id, parameter, value) - 1) / 2 AS mean_rank
    FROM model_draws
    WHERE site_no IS NULL
)
SELECT model_id, parameter, chain, bin, count(*) FILTER (floor(20 * (mean_rank - 1) / n) + 1 = bin) AS n_draws
FROM (SELECT *, unnest(range(1, 21))::INT AS bin FROM ranked)
GROUP BY ALL
