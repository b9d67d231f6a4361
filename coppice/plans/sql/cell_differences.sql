-- Per draw, an earlier level less a later one, for each two cells that differ in one factor.
-- uses: cell_predictions
WITH sides AS (
    SELECT *, list_position(['1', '2', '3', 'NoAsh', 'NotPresent', 'Present', '0', '0.2', '0.7',
                             'Low', 'Moderate', 'High'], level) AS place
    FROM (
        SELECT *, unnest(['wave', 'exposure', 'deer']) AS factor, unnest([wave::TEXT, exposure, deer]) AS level,
               unnest([exposure || '|' || deer, wave || '|' || deer, wave || '|' || exposure]) AS stratum
        FROM cell_predictions
    )
)
SELECT model_id, family, factor, stratum, a.level AS level_a, b.level AS level_b,
       a.eta - b.eta AS eta, a.eta_hu - b.eta_hu AS eta_hu, a.expected - b.expected AS expected
FROM sides a
JOIN sides b USING (model_id, family, factor, stratum, chain, draw)
WHERE a.place < b.place
