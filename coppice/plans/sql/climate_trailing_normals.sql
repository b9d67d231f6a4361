-- uses: site_measures, climate_measures, visit_dates
SELECT site_no, s.measure, survey_year, CASE WHEN count(value) = count(found) THEN avg(value) END AS value,
       count(found) AS n_years
FROM site_measures s
JOIN (SELECT site_no, min(survey_year) AS survey_year FROM visit_dates WHERE wave = 3 GROUP BY site_no) USING (site_no)
LEFT JOIN climate_measures c
       ON c.measure = s.measure AND c.ix = s.ix AND c.iy = s.iy
      AND clim_year BETWEEN survey_year - 20 AND survey_year - 1 AND clim_year BETWEEN 1998 AND 2021
GROUP BY site_no, s.measure, survey_year
