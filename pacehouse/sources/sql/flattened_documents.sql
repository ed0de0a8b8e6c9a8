-- Every document as an activity row, with its page's run, number and time.
WITH typed AS (
    SELECT
        request_id,
        map_from_entries(list((key_name, {
            'string': if(kind = 'string', text, NULL),
            'text': if(kind IN ('string', 'integer'), text, NULL),
            'whole': if(kind = 'integer', try_cast(text AS INTEGER), NULL),
            'number': if(
                kind IN ('integer', 'fraction') AND isfinite(try_cast(text AS DOUBLE)), text, NULL
            ),
            'pair': if(
                kind = 'array' AND regexp_full_match(text, '\[[-+.\deE]+,[-+.\deE]+\]'),
                try_cast(value AS DOUBLE[]),
                NULL
            )
        }))) AS v
    FROM ${document_entries}
    GROUP BY request_id
)
SELECT
    request_id, run_at, page, fetched_at,
    v['id'].text AS id,
    v['name'].text AS name,
    v['distance'].number::DOUBLE AS distance,
    v['moving_time'].number::DOUBLE AS moving_time,
    v['elapsed_time'].number::DOUBLE AS elapsed_time,
    try_cast(v['total_elevation_gain'].number AS DECIMAL(10, 1)) AS total_elevation_gain,
    v['type'].text AS type,
    v['workout_type'].text AS workout_type,
    v['location_country'].text AS location_country,
    v['achievement_count'].whole AS achievement_count,
    v['kudos_count'].whole AS kudos_count,
    v['comment_count'].whole AS comment_count,
    v['athlete_count'].whole AS athlete_count,
    v['average_speed'].number::DOUBLE AS average_speed,
    v['max_speed'].number::DOUBLE AS max_speed,
    v['average_cadence'].number::DOUBLE AS average_cadence,
    v['average_temp'].number::DOUBLE AS average_temp,
    v['average_heartrate'].number::DOUBLE AS average_heartrate,
    v['max_heartrate'].number::DOUBLE AS max_heartrate,
    v['suffer_score'].number::DOUBLE AS suffer_score,
    CASE WHEN regexp_full_match(v['start_date'].string, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ')
        THEN try_strptime(v['start_date'].string, '%Y-%m-%dT%H:%M:%SZ')
    END AS start_date,
    ltrim(regexp_replace(v['timezone'].string, '(?s)[(\[].*?[)\]]', '', 'g'), ' ') AS timezone,
    v['start_latlng'].pair[1] AS lat,
    v['start_latlng'].pair[2] AS lng,
    athlete_id
FROM ${page_documents} LEFT JOIN typed USING (request_id)
WHERE page_kind = 'document'
