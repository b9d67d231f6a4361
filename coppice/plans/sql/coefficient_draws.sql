-- Every coefficient's draws, with its factors and the share of its effect reached at Moderate.
SELECT c.model_id, c.chain, c.draw, split_part(c.parameter, '_', 1) AS half,
       string_split(regexp_replace(c.parameter, '^(b|hu)_', ''), ':') AS factors,
       c.value, coalesce(s.value, 0.5) AS share
FROM model_draws c
LEFT JOIN model_draws s
       ON (s.model_id, s.chain, s.draw, s.parameter) = (c.model_id, c.chain, c.draw, 'simo_' || c.parameter)
WHERE regexp_matches(c.parameter, '^(b|hu)_')
