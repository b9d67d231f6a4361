-- uses: start_dates
WITH corrections (site, agreed) AS (
    VALUES (53, DATE '1971-09-08'), (68, DATE '1971-08-23'), (72, DATE '1971-09-20'),
           (90, DATE '1971-07-15'), (99, DATE '1971-09-13')
), old_sites AS (
    SELECT site, min(one.parsed_date) AS first_wave, min(two.parsed_date) AS second_wave
    FROM descriptors_old
    LEFT JOIN survey_dates_parsed one ON one.source = 'date1971' AND one.raw_text = date1971
    LEFT JOIN survey_dates_parsed two ON two.source = 'date2003' AND two.raw_text = date2003
    GROUP BY site
), old_plots AS (
    SELECT DISTINCT site, plot, coalesce(agreed, first_wave) AS first_wave, second_wave
    FROM descriptors_old
    JOIN old_sites USING (site)
    LEFT JOIN corrections USING (site)
    WHERE plot IS NOT NULL
), dated AS (
    SELECT site_no, plot_no, 3 AS wave, min(parsed_date) AS visit_date
    FROM start_dates
    GROUP BY site_no, plot_no
    HAVING count(parsed_date) = count(*)
    UNION ALL SELECT site, plot, 1, first_wave FROM old_plots
    UNION ALL SELECT site, plot, 2, second_wave FROM old_plots
)
SELECT *, year(visit_date)::INT AS survey_year, dayofyear(visit_date)::INT AS day_of_year
FROM dated
WHERE visit_date IS NOT NULL
