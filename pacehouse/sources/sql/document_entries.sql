-- The last value of each top-level key of each document, with its JSON kind.
SELECT
    request_id,
    entry.key AS key_name,
    entry.value AS value,
    json_extract_string(entry.value, '$') AS text,
    CASE entry.type
        WHEN 'VARCHAR' THEN 'string'
        WHEN 'BIGINT' THEN 'integer'
        WHEN 'UBIGINT' THEN 'integer'
        WHEN 'DOUBLE' THEN if(regexp_full_match(entry.value, '-?\d+'), 'integer', 'fraction')
        ELSE lower(entry.type)
    END AS kind
FROM ${page_documents}, json_each(document) AS entry
QUALIFY row_number() OVER (PARTITION BY request_id, entry.key ORDER BY entry.id DESC) = 1
