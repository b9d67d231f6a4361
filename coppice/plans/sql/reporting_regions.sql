SELECT site_no, country, awi_region,
       CASE WHEN country IN ('Scotland', 'Wales') THEN country
            WHEN awi_region = 'EastMidlands' THEN 'NorthEast'
            WHEN awi_region IN ('South', 'East') THEN 'SouthEast'
            WHEN awi_region = 'WalesandNW' THEN 'NorthWest'
            ELSE awi_region END AS region
FROM (SELECT site AS site_no, min(country) AS country FROM descriptors_old WHERE country <> '' GROUP BY site)
LEFT JOIN site_register USING (site_no)
WHERE site_no IS NOT NULL
