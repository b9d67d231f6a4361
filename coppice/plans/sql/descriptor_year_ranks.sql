WITH years AS (
    SELECT 2022 AS survey_year FROM descriptors_new WHERE code_group = 'B' AND code < 100
    UNION ALL SELECT year FROM descriptors_old WHERE code BETWEEN 15 AND 34 AND year IS NOT NULL
), ranked AS (
    SELECT survey_year, count(*) AS n_rows, rank() OVER (ORDER BY survey_year)::INT AS year_rank,
           list_position([1971, 2001, 2022], survey_year) AS wave
    FROM years
    GROUP BY survey_year
)
SELECT *, coalesce(year_rank = wave, false) AS agrees FROM ranked
