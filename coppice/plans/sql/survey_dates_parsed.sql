WITH texts AS (
    SELECT 'start' AS source, description AS raw_text
    FROM descriptors_new
    WHERE code_group_description = 'Survey start date'
    UNION ALL SELECT 'date1971', date1971 FROM descriptors_old
    UNION ALL SELECT 'date2003', date2003 FROM descriptors_old
), split AS (
    SELECT source, raw_text, count(*) AS n_rows,
           regexp_extract(raw_text, '^ *([0-9]{1,2})[-/. ]([0-9]{1,2}|[A-Za-z]+)[-/. ]([0-9]{4}|[0-9]{2}) *$',
                          ['d', 'm', 'y']) AS parts
    FROM texts
    WHERE raw_text <> ''
    GROUP BY source, raw_text
), numbered AS (
    SELECT source, raw_text, n_rows, parts.d AS d, coalesce(TRY_CAST(parts.m AS INT), month_no) AS m,
           TRY_CAST(parts.y AS INT) + CASE WHEN length(parts.y) = 4 THEN 0 WHEN parts.y >= '69' THEN 1900 ELSE 2000 END AS y
    FROM split
    LEFT JOIN (
        SELECT DISTINCT month_no, unnest([strftime(day, '%B'), strftime(day, '%b')]) AS month_name
        FROM (SELECT range AS month_no, make_date(2001, range, 1) AS day FROM range(1, 13))
    ) ON lower(month_name) = lower(parts.m)
)
SELECT source, raw_text, n_rows,
       CASE WHEN y > 0 THEN TRY_CAST(lpad(y::TEXT, 4, '0') || '-' || m || '-' || d AS DATE) END AS parsed_date
FROM numbered
