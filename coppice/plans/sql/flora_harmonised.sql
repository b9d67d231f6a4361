-- uses: coded_taxa
WITH old_once AS (
    SELECT DISTINCT site, plot, yr_2, amalgams, cov, coalesce(bryo, '') AS bryo
    FROM flora_old
    WHERE yr_2 IN (1, 2) AND NOT isnan(cov) AND bryo IS DISTINCT FROM 'b'
), records AS (
    SELECT site AS site_no, plot AS plot_no, yr_2 AS wave, amalgams AS code,
           CASE WHEN isfinite(sum(cov)) AND sum(cov) >= 1 THEN sum(cov) ELSE 1 END AS cover
    FROM old_once
    GROUP BY site, plot, yr_2, amalgams
    UNION ALL
    SELECT site_no, plot_no, 3, brc_number, CASE WHEN isfinite(total_cover) THEN total_cover END
    FROM flora_new
), per_taxon AS (
    SELECT site_no, plot_no, wave, amalgam_code, amalgam_name,
           CASE WHEN count(cover) = count(*) THEN max(cover) END AS cover
    FROM records
    JOIN coded_taxa ON raw_code = TRY_CAST(round_even(code, 1) AS DECIMAL(12, 1))
    WHERE site_no IS NOT NULL AND plot_no IS NOT NULL
    GROUP BY site_no, plot_no, wave, amalgam_code, amalgam_name, raw_code
)
SELECT site_no, plot_no, wave, amalgam_code, amalgam_name,
       CASE WHEN count(cover) = count(*) THEN sum(cover) END AS cover
FROM per_taxon
GROUP BY ALL
