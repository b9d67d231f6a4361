-- uses: model_rows
WITH shared AS (
    SELECT model_id, chain, draw, map(list(parameter), list(value)) AS coefficients
    FROM model_draws
    WHERE site_no IS NULL
    GROUP BY ALL
), site_effects AS (
    SELECT * REPLACE (max(site_no) OVER (PARTITION BY model_id, parameter) AS site_no) FROM model_draws
), scored AS (
    SELECT model_id, site_no, plot_no, wave, response, y,
           coalesce(coefficients['b_wave' || wave], 0) + value + coalesce(coefficients['b_yday'] * yday, 0) AS eta
    FROM site_effects
    JOIN shared USING (model_id, chain, draw)
    JOIN model_rows USING (response, site_no)
    WHERE design = 'time' AND response IN ('species_rich', 'regen')
)
SELECT model_id, site_no, plot_no, wave, response, y AS observed,
       avg(if(response = 'regen', 1 / (1 + exp(-eta)), exp(eta))) AS expected, y - expected AS residual
FROM scored
GROUP BY model_id, site_no, plot_no, wave, response, y
