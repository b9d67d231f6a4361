-- uses: model_rows, joint_cohort
WITH changes AS (
    SELECT response, site_no, plot_no, wave,
           CASE WHEN lead(wave) OVER history = wave + 1 THEN lead(observation) OVER history - observation END AS change
    FROM (SELECT *, y / coalesce(trials, 1) AS observation FROM model_rows)
    SEMI JOIN joint_cohort USING (site_no, plot_no, wave)
    WINDOW history AS (PARTITION BY response, site_no, plot_no ORDER BY wave)
)
SELECT response, wave AS from_wave, exposure, deer, count(*) AS n_plots, avg(change) AS mean_change,
       stddev_samp(change) / sqrt(count(*)) AS std_error
FROM changes
JOIN joint_cohort USING (site_no, plot_no, wave)
WHERE change IS NOT NULL
GROUP BY ALL
