-- uses: plot_diversity
WITH boxes AS (
    SELECT site_no, plot_no, 3 AS wave, code_group = 'B' AND code < 100 AS young,
           code = 16 AND data_sheet = 'Plot description' AS young_ash
    FROM descriptors_new
    UNION ALL
    SELECT site, plot, if(year = 1971, 1, 2), code BETWEEN 15 AND 34, code = 16 AND field_sheet = 'Plot descriptions'
    FROM descriptors_old
    WHERE year IN (1971, 2001)
), ticked AS (
    SELECT site_no, plot_no, wave, bool_or(young) AS young, bool_or(young_ash) AS young_ash
    FROM boxes
    WHERE site_no IS NOT NULL AND plot_no IS NOT NULL AND (young OR young_ash)
    GROUP BY ALL
)
SELECT site_no, plot_no, wave,
       CASE WHEN young THEN true WHEN species_rich IS NOT NULL THEN false END AS regen,
       CASE WHEN young_ash THEN true WHEN species_rich IS NOT NULL THEN false END AS ash_regen
FROM ticked
FULL JOIN plot_diversity USING (site_no, plot_no, wave)
