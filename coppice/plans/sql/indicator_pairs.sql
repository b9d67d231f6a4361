WITH marks AS (
    SELECT TRY_CAST(round_even(amalg_brc_code, 1) AS DECIMAL(12, 1)) AS amalgam_code,
           unnest(['SouthWest', 'South', 'SouthEast', 'East', 'WalesandNW', 'NorthernIreland', 'Scotland',
                   'NorthEast', 'EastMidlands']) AS awi_region,
           unnest([southwest, south, southeast, east, walesandnw, northernireland, scotland,
                   northeast, eastmidlands]) AS mark
    FROM indicator_matrix
)
SELECT DISTINCT amalgam_code, awi_region
FROM marks
WHERE mark = 'Y' AND amalgam_code IS NOT NULL
