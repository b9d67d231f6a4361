-- uses: plot_diversity, indicator_rows
SELECT site_no, plot_no, wave, count(amalgam_code) AS awi_rich
FROM plot_diversity
LEFT JOIN indicator_rows USING (site_no, plot_no, wave)
GROUP BY ALL
