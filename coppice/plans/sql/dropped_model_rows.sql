-- uses: candidate_rows
SELECT response, reason, count(*) AS n_rows
FROM candidate_rows
WHERE reason IS NOT NULL
GROUP BY ALL
