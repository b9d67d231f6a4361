-- The harmonised rows that are indicators in their site's region.
-- uses: flora_harmonised, indicator_pairs
SELECT site_no, plot_no, wave, amalgam_code
FROM flora_harmonised
JOIN site_register USING (site_no)
JOIN indicator_pairs USING (amalgam_code, awi_region)
