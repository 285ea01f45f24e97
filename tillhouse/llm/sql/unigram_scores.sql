-- Each document's add-one unigram score, learned from six folds in seven. A space stands for the end token.
WITH tokens AS (
    SELECT doc_id, crc32(doc_id::VARCHAR) % 7 = 2 AS held_out,
           unnest(list_append(regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+'
           ), ' ')) AS token
    FROM documents
), counts AS (
    SELECT token, count(*) FILTER (NOT held_out) AS seen, (sum(seen) OVER ())::BIGINT AS train_tokens,
           count(*) FILTER (seen > 0) OVER () AS vocabulary
    FROM tokens
    GROUP BY token
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(*) FILTER (seen > 0) AS n_known, train_tokens,
       sum(log10((seen + 1) / (train_tokens + vocabulary + 1))) AS base_score
FROM tokens JOIN counts USING (token)
GROUP BY ALL
