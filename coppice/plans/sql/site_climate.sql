-- uses: climate_normals
SELECT site_no, easting_m, northing_m, COLUMNS('_[0-9]{4}$')
FROM site_points
JOIN (SELECT site_no, COLUMNS('^(winter|summer)_.*') AS '\0_1971' FROM climate_normals WHERE wave = 1) USING (site_no)
JOIN (SELECT site_no, COLUMNS('^(winter|summer)_.*') AS '\0_2001' FROM climate_normals WHERE wave = 2) USING (site_no)
JOIN (SELECT site_no, COLUMNS('^(winter|summer)_.*') AS '\0_2022' FROM climate_normals WHERE wave = 3) USING (site_no)
