-- Every harmonised row once for each of its ground flora growth forms.
-- uses: flora_harmonised
SELECT site_no, plot_no, wave, amalgam_code, growth_form, CASE WHEN cover < 5 THEN 1 ELSE cover END AS cover
FROM flora_harmonised
JOIN (SELECT DISTINCT amalgam_code, growth_form FROM coded_taxa) USING (amalgam_code)
WHERE growth_form IN ('f', 'fe', 'g', 'm', 's', 'w')
