SELECT doc_id,
       max(doc_id) OVER copies AS keep_id,
       (sum(times) OVER copies)::BIGINT AS group_size,
       doc_id IS NOT DISTINCT FROM max(doc_id) OVER copies AS kept,
       sha256(text) AS text_sha256
FROM (SELECT doc_id, coalesce(text, '') AS text, count(*) AS times FROM documents GROUP BY ALL)
WINDOW copies AS (PARTITION BY text)
