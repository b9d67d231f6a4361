-- uses: indicator_rows
SELECT site_no, wave, count(DISTINCT amalgam_code) AS awi_rich
FROM indicator_rows
GROUP BY ALL
