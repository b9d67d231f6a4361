-- uses: ground_flora_entries
SELECT site_no, wave, count(DISTINCT amalgam_code) AS species_rich
FROM ground_flora_entries
GROUP BY ALL
