-- Stand structure of the visits that have live stems.
-- uses: stems_harmonised
WITH totals AS (
    SELECT site_no, plot_no, wave, CAST(sum(n_stems) AS BIGINT) AS stem_count,
           CASE WHEN count(dbh_class) = count(*) THEN sum(n_stems * pi() * ((5 * dbh_class - 2.5) / 2) ** 2) END AS area,
           count(DISTINCT tree_code) AS tree_richness
    FROM stems_harmonised
    WHERE live
    GROUP BY ALL
)
SELECT site_no, plot_no, wave, stem_count, area / nullif(stem_count, 0) AS mean_basal_area,
       coalesce(area, 0) AS sum_basal_area, tree_richness
FROM totals
