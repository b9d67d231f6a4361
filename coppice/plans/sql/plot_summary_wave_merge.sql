-- uses: plot_summary
SELECT *, CASE WHEN wave = 3 THEN 'inserted' WHEN dieback IS NOT NULL THEN 'updated' ELSE 'unchanged' END AS action
FROM plot_summary
