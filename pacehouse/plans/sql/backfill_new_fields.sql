WITH entries AS (SELECT * FROM ${document_entries}),
maps AS (SELECT request_id, value AS route FROM entries WHERE key_name = 'map' AND kind = 'object'),
routes AS (
    SELECT
        request_id,
        if(entry.type = 'VARCHAR', json_extract_string(entry.value, '$'), NULL) AS summary_polyline
    FROM maps, json_each(route) AS entry
    WHERE entry.key = 'summary_polyline'
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY entry.id DESC) = 1
),
sent AS (
    SELECT
        request_id,
        max(text) FILTER (key_name = 'id' AND kind IN ('string', 'integer')) AS id,
        max(text = 'true') FILTER (key_name = 'commute' AND kind = 'boolean') AS commute,
        max(try_cast(text AS DOUBLE)) FILTER (
            key_name = 'average_watts' AND kind IN ('integer', 'fraction')
            AND isfinite(try_cast(text AS DOUBLE))
        ) AS average_watts
    FROM entries
    GROUP BY request_id
),
latest AS (
    SELECT athlete_id, id, commute, average_watts, summary_polyline
    FROM api_pages JOIN sent USING (request_id) LEFT JOIN routes USING (request_id)
    QUALIFY row_number() OVER (
        PARTITION BY athlete_id, id ORDER BY fetched_at DESC, request_id DESC
    ) = 1
)
SELECT activities.*, commute, average_watts, summary_polyline
FROM activities LEFT JOIN latest USING (athlete_id, id)
