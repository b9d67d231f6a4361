-- The sites with a valid deer rating.
SELECT site_no, if(r.deer = 'None', 'Low', r.deer) AS deer,
       CASE r.deer WHEN 'High' THEN 3 WHEN 'Moderate' THEN 2 ELSE 1 END AS deer_rank
FROM site_register r
WHERE r.deer IN ('None', 'Low', 'Moderate', 'High')
