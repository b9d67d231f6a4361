-- uses: coded_taxa
WITH records AS (
    SELECT TRY_CAST(round_even(brc_number, 1) AS DECIMAL(12, 1)) AS raw_code, site_no, plot_no,
           brc_names AS typed_name, true AS recorded
    FROM flora_new
), entries AS (
    SELECT DISTINCT raw_code, amalgam_code, amalgam_name, true AS listed FROM coded_taxa
)
SELECT coalesce(records.raw_code, entries.raw_code) AS raw_code,
       CASE WHEN listed IS NULL THEN 'not listed' WHEN recorded IS NULL THEN 'not recorded'
            ELSE 'matched' END AS status,
       site_no, plot_no, typed_name, amalgam_code, amalgam_name
FROM records
FULL JOIN entries ON records.raw_code IS NOT DISTINCT FROM entries.raw_code
