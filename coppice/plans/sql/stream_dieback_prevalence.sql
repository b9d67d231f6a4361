-- uses: disease_flags, start_dates
SELECT site_no, count(*) AS n_plots, count(*) FILTER (dieback = 'Present') AS n_diseased,
       n_diseased / n_plots AS prevalence, first_date, last_date
FROM disease_flags
LEFT JOIN (
    SELECT site_no, min(parsed_date) AS first_date, max(parsed_date) AS last_date FROM start_dates GROUP BY site_no
) USING (site_no)
GROUP BY site_no, first_date, last_date
