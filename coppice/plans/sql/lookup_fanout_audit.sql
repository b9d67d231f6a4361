-- uses: coded_taxa
WITH trees AS (
    SELECT TRY_CAST(round_even(amalg_brc_code, 1) AS DECIMAL(12, 1)) AS source_code,
           TRY_CAST(round_even(actual_amalg_brc_code, 1) AS DECIMAL(12, 1)) AS canonical, dbh_tree_shrub
    FROM tree_taxa
), targets AS (
    SELECT 'raw_to_amalgam' AS relation, raw_code AS code, count(DISTINCT [amalgam_code]) AS n_targets
    FROM coded_taxa GROUP BY raw_code
    UNION ALL SELECT 'amalgam_to_name', amalgam_code, count(DISTINCT [amalgam_name]) FROM coded_taxa GROUP BY 2
    UNION ALL SELECT 'amalgam_to_form', amalgam_code, count(DISTINCT [growth_form]) FROM coded_taxa GROUP BY 2
    UNION ALL SELECT 'source_to_canonical', source_code, count(DISTINCT [canonical]) FROM trees GROUP BY 2
    UNION ALL SELECT 'canonical_to_kind', canonical, count(DISTINCT [dbh_tree_shrub]) FROM trees GROUP BY 2
)
SELECT * FROM targets WHERE code IS NOT NULL AND n_targets > 1
