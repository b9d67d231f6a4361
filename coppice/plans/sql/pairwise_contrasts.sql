-- uses: cell_differences
WITH sorted AS (
    SELECT model_id, factor, stratum, level_a, level_b, median(value) AS median, list(value ORDER BY value) AS v
    FROM (SELECT *, if(family = 'hurdle_gamma', expected, eta) AS value FROM cell_differences)
    GROUP BY ALL
), measured AS (
    SELECT *, least(round_even(len(v) * 95 / 100, 0)::BIGINT, len(v) - 1) AS span,
           [v[i + span] - v[i] FOR i IN range(1, len(v) - span + 1)] AS widths
    FROM sorted
), chosen AS (
    SELECT *, list_position([width <= list_min(widths) + 1e-9 FOR width IN widths], true) AS start FROM measured
)
SELECT * EXCLUDE (v, span, widths, start), v[start] AS hpd_lower, v[start + span] AS hpd_upper FROM chosen
