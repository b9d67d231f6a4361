-- uses: plot_diversity
WITH found AS (
    SELECT site_no, plot_no, wave, sum(CASE WHEN cover < 5 THEN 1 ELSE cover END) AS total
    FROM flora_harmonised
    WHERE amalgam_name = 'Rubus fruticosus agg.'
    GROUP BY ALL
    HAVING count(cover) = count(*)
)
SELECT site_no, plot_no, wave, coalesce(total, 0) AS bramble
FROM plot_diversity
LEFT JOIN found USING (site_no, plot_no, wave)
