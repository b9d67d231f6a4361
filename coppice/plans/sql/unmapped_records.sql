-- uses: coded_taxa
WITH plants AS (
    SELECT 'flora_new' AS source, site_no, brc_number AS code FROM flora_new
    UNION ALL SELECT 'flora_old', site, amalgams FROM flora_old
), unmapped AS (
    SELECT source, site_no, code, NULL AS raw_name
    FROM plants
    ANTI JOIN coded_taxa ON raw_code = TRY_CAST(round_even(code, 1) AS DECIMAL(12, 1))
    WHERE isfinite(code)
    UNION ALL
    SELECT 'stems_new', site_no, NULL, species
    FROM stems_new
    ANTI JOIN tree_taxa ON amalgam_names = if(species = 'Aesculus hippocastanus', 'Aesculus hippocastanum', species)
    WHERE species <> 'None'
    UNION ALL
    SELECT 'stems_old', site, amalgams, s.amalgam_names
    FROM stems_old s
    ANTI JOIN tree_taxa t ON t.amalg_brc_code = s.amalgams AND t.amalgam_names = s.amalgam_names
)
SELECT source, TRY_CAST(round_even(code, 1) AS DECIMAL(12, 1)) AS raw_code, raw_name, count(*) AS n_rows,
       count(DISTINCT site_no) AS n_sites
FROM unmapped
GROUP BY ALL
