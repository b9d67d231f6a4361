-- Each cell's predictions per draw on the mean survey day.
-- uses: cell_terms, visit_dates
SELECT *, base + slope * yday AS eta, base_hu + slope_hu * yday AS eta_hu,
       CASE WHEN family = 'gaussian' THEN eta
            WHEN family IN ('bernoulli', 'binomial') THEN 1 / (1 + exp(-eta))
            WHEN family = 'hurdle_gamma' THEN exp(eta) * (1 - 1 / (1 + exp(-eta_hu)))
            ELSE exp(eta) END AS expected
FROM (SELECT *, (SELECT (avg(day_of_year) - 200) / 30 FROM visit_dates) AS yday FROM cell_terms)
