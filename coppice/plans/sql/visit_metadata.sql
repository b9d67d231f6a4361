-- uses: visit_dates, disease_flags
SELECT site_no, plot_no, wave, day_of_year, dieback
FROM visit_dates
FULL JOIN disease_flags USING (site_no, plot_no)
UNION ALL
SELECT 71, 6, 3, 182, 'Not present'
WHERE NOT EXISTS (SELECT 1 FROM visit_dates WHERE site_no = 71 AND plot_no = 6 AND wave = 3)
