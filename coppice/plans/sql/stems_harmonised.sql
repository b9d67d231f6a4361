WITH classed AS (
    SELECT *, CASE WHEN dbh >= 0 AND dbh < 195 THEN CAST(floor(dbh / 5) + 1 AS INT) END AS dbh_class
    FROM stems_new
    WHERE NOT isnan(dbh) AND species <> 'None'
), counted AS (
    SELECT site_no, plot_no, 3 AS wave, actual_amalg_brc_code, dbh_class,
           dead IS DISTINCT FROM 'Yes' AS live, 1 AS stems
    FROM classed
    JOIN tree_taxa ON amalgam_names = if(species = 'Aesculus hippocastanus', 'Aesculus hippocastanum', species)
    WHERE (quarter IN (1, 3) AND dbh_tree_shrub IN ('T', 'S'))
       OR (quarter IN (2, 4) AND dbh_tree_shrub = 'T' AND dbh_class > 1)
    UNION ALL
    SELECT site, plot, yr, actual_amalg_brc_code, CASE WHEN dbhclass BETWEEN 1 AND 39 THEN dbhclass END,
           coalesce(status LIKE 'L%', false), coalesce("count", 1)
    FROM stems_old
    JOIN tree_taxa USING (amalgam_names)
    WHERE amalgams = amalg_brc_code AND yr IN (1, 2) AND dbh_tree_shrub IN ('T', 'S')
)
SELECT site_no, plot_no, wave, TRY_CAST(round_even(actual_amalg_brc_code, 1) AS DECIMAL(12, 1)) AS tree_code,
       dbh_class, live, CAST(sum(stems) AS BIGINT) AS n_stems
FROM counted
WHERE site_no IS NOT NULL AND plot_no IS NOT NULL
GROUP BY ALL
