-- uses: ground_flora_entries
SELECT 'plot' AS grain, site_no, plot_no, wave, count(DISTINCT amalgam_code) AS species_rich
FROM ground_flora_entries GROUP BY ALL
UNION ALL
SELECT 'site', site_no, NULL, wave, count(DISTINCT amalgam_code) FROM ground_flora_entries GROUP BY ALL
UNION ALL
SELECT 'study', NULL, NULL, wave, count(DISTINCT amalgam_code) FROM ground_flora_entries GROUP BY ALL
