SELECT site AS site_no, easting * 100 AS easting_m, northing * 100 AS northing_m,
       floor(easting_m / 1000)::BIGINT AS ix, floor(northing_m / 1000)::BIGINT AS iy,
       count(*) OVER (PARTITION BY site) AS n_positions
FROM (SELECT DISTINCT site, easting, northing FROM descriptors_old)
WHERE site IS NOT NULL AND isfinite(easting) AND isfinite(northing)
QUALIFY row_number() OVER (PARTITION BY site ORDER BY easting, northing) = 1
