-- uses: candidate_rows
SELECT * EXCLUDE (reason)
FROM candidate_rows
WHERE reason IS NULL
