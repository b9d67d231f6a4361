-- Each document's log10 probability under the smoothed token frequencies of the training documents.
WITH texts AS (
    SELECT row_number() OVER () AS row_no, doc_id, held_out,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS body
    FROM documents
), tokens AS (
    SELECT row_no, doc_id, held_out, unnest(list_append(regexp_extract_all(body, '[^\x20\x09-\x0D]+'), '')) AS token
    FROM texts
), counts AS (
    SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token
), totals AS (
    SELECT coalesce(sum(c), 0)::BIGINT AS train_tokens, count(*) AS n_distinct FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, train_tokens,
       sum(log10((coalesce(c, 0) + 1e-1) / (train_tokens + 1e-1 * (n_distinct + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY row_no, doc_id, held_out, train_tokens
