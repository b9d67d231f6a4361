-- A visit's terms are all products of its active factors, at most one from each set.
-- uses: joint_cohort
WITH by_wave AS (
    SELECT *, unnest(['', CASE WHEN wave > 1 THEN 'wave' || wave END]) AS a FROM joint_cohort
), by_exposure AS (
    SELECT *, unnest(['', nullif(exposure, 'NoAsh')]) AS b FROM by_wave WHERE a IS NOT NULL
), by_deer AS (
    SELECT *, unnest(['', 'deer2', 'deer3'][1:deer_rank]) AS c FROM by_exposure WHERE b IS NOT NULL
)
SELECT site_no, plot_no, wave, concat_ws(':', nullif(a, ''), nullif(b, ''), nullif(c, '')) AS term, 1::DOUBLE AS value
FROM by_deer
WHERE a || b || c <> ''
UNION ALL SELECT site_no, plot_no, wave, 'wave1', 1 FROM joint_cohort WHERE wave = 1
UNION ALL SELECT site_no, plot_no, wave, 'yday', yday FROM joint_cohort WHERE yday <> 0
