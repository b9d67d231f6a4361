-- Each cell's linear predictors per draw: their value at a scaled day of 0, and their slope in that day.
-- uses: coefficient_draws
WITH by_wave AS (
    SELECT *, unnest([1, 2, 3]) AS wave FROM (SELECT DISTINCT model_id, response, family, design FROM model_draws)
), by_exposure AS (
    SELECT *, unnest(CASE WHEN design IN ('disease', 'joint') THEN ['NoAsh', 'NotPresent', 'Present']
                          WHEN design IN ('site_disease', 'site_joint') THEN ['0', '0.2', '0.7']
                          ELSE ['all'] END) AS exposure
    FROM by_wave
), cells AS (
    SELECT *, unnest(if(design IN ('deer', 'joint', 'site_joint'), ['Low', 'Moderate', 'High'], ['all'])) AS deer
    FROM by_exposure
), effects AS (
    SELECT *, value * list_product([
               CASE WHEN factor = 'deer' THEN CASE deer WHEN 'Moderate' THEN 2 * share WHEN 'High' THEN 2 ELSE 0 END
                    WHEN factor = 'prevalence' THEN coalesce(TRY_CAST(exposure AS DOUBLE), 0)
                    ELSE (factor IN ('wave' || wave, exposure))::INT END
               FOR factor IN factors]) AS effect
    FROM cells
    JOIN coefficient_draws USING (model_id)
)
SELECT model_id, response, family, design, wave, exposure, deer, chain, draw,
       coalesce(sum(effect) FILTER (half = 'b'), 0) AS base,
       coalesce(sum(value) FILTER (half = 'b' AND factors = ['yday']), 0) AS slope,
       CASE WHEN family = 'hurdle_gamma' THEN coalesce(sum(effect) FILTER (half = 'hu'), 0) END AS base_hu,
       coalesce(sum(value) FILTER (half = 'hu' AND factors = ['yday']), 0) AS slope_hu
FROM effects
GROUP BY model_id, response, family, design, wave, exposure, deer, chain, draw
