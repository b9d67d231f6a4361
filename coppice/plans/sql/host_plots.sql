SELECT DISTINCT site_no, plot_no, true AS ash_present
FROM stems_new
JOIN site_register USING (site_no)
WHERE species = 'Fraxinus excelsior' AND plot_no IS NOT NULL
