SELECT model_id, parameter,
       CASE WHEN regexp_matches(parameter, '^(b|hu)_') THEN 'fixed'
            WHEN starts_with(parameter, 'simo_') THEN 'simplex'
            WHEN starts_with(parameter, 'sd_') THEN 'group_sd'
            WHEN starts_with(parameter, 'r_site') THEN 'site_effect'
            ELSE 'family' END AS kind,
       count(*) AS n_draws, avg(value) AS estimate, stddev_samp(value) AS est_error,
       quantile_cont(value, 0.025) AS lower95, quantile_cont(value, 0.975) AS upper95
FROM model_draws
GROUP BY model_id, parameter
