SELECT
    key_name,
    if(kind IN ('integer', 'fraction'), 'number', kind) AS value_kind,
    count(*) AS document_count,
    count(*) / (SELECT count(document) FROM ${page_documents}) AS document_share,
    key_name = 'start_latlng' OR key_name IN (
        SELECT column_name FROM (DESCRIBE SELECT * EXCLUDE (lat, lng, athlete_id) FROM activities)
    ) AS extracted
FROM ${document_entries}
GROUP BY key_name, value_kind
