SELECT site AS site_no, min(d.country) AS country, max(d.country) AS other_country,
       count(DISTINCT d.country) AS n_countries
FROM descriptors_old d
WHERE site IS NOT NULL AND d.country <> ''
GROUP BY site
HAVING n_countries > 1
