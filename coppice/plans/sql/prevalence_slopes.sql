-- Per draw of a site-level fit, the linear predictor without disease and its slope in prevalence.
-- uses: cell_terms
SELECT free.*, (exposed.base - free.base) / 0.7 AS rise, (exposed.base_hu - free.base_hu) / 0.7 AS rise_hu
FROM cell_terms free
JOIN cell_terms exposed USING (model_id, wave, deer, chain, draw)
WHERE free.exposure = '0' AND exposed.exposure = '0.7'
