-- The species lookup with its codes cut to one decimal.
SELECT TRY_CAST(round_even(brc_number, 1) AS DECIMAL(12, 1)) AS raw_code,
       TRY_CAST(round_even(amalg_brc_code, 1) AS DECIMAL(12, 1)) AS amalgam_code,
       amalg_brc_name AS amalgam_name,
       growth_form
FROM taxa
