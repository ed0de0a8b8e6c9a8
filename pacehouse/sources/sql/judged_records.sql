-- Every export line with its fields and, if it is bad, what is wrong with it.
WITH split AS (
    SELECT
        *,
        regexp_full_match(line || '|', '(("([^"]|"")*"|[^"|][^|]*)?\|)+') AS is_sound,
        list_transform(
            regexp_extract_all(line || '|', '("(?:[^"]|"")*"|[^|]*)\|', 1),
            lambda f: nullif(if(f[1] = '"', replace(f[2:-2], '""', '"'), f), '')
        ) AS fields
    FROM export_lines
),
typed_columns (position, name, kind) AS (
    VALUES
        (3, 'distance', 'double'), (4, 'moving_time', 'double'), (5, 'elapsed_time', 'double'),
        (6, 'total_elevation_gain', 'decimal'), (10, 'achievement_count', 'int'),
        (11, 'kudos_count', 'int'), (12, 'comment_count', 'int'), (13, 'athlete_count', 'int'),
        (14, 'average_speed', 'double'), (15, 'max_speed', 'double'),
        (16, 'average_cadence', 'double'), (17, 'average_temp', 'double'),
        (18, 'average_heartrate', 'double'), (19, 'max_heartrate', 'double'),
        (20, 'suffer_score', 'double'), (21, 'start_date', 'time'), (23, 'lat', 'double'),
        (24, 'lng', 'double')
),
cells AS (
    SELECT line_id, unnest(fields) AS text, generate_subscripts(fields, 1) AS position
    FROM split
    WHERE is_sound AND len(fields) = 24
),
misfits AS (
    SELECT line_id, arg_min(name, position) AS bad_column, arg_min(text, position) AS bad_text
    FROM cells JOIN typed_columns USING (position)
    WHERE text IS NOT NULL AND CASE
        WHEN kind = 'time' THEN
            strftime(try_cast(text AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = text AND length(text) = 19
        WHEN kind = 'int' THEN
            regexp_full_match(text, '-?\d+') AND try_cast(text AS INTEGER) IS NOT NULL
        WHEN NOT regexp_full_match(text, '-?\d+(\.\d+)?([eE][-+]?\d+)?') THEN false
        WHEN kind = 'double' THEN isfinite(try_cast(text AS DOUBLE))
        ELSE try_cast(text AS DECIMAL(10, 1)) IS NOT NULL
    END IS NOT TRUE
    GROUP BY line_id
)
SELECT
    line_id, export_date, athlete_id, fields, bad_column, bad_text,
    CASE
        WHEN line = '' THEN 'blank'
        WHEN NOT is_sound THEN 'quoting'
        WHEN len(fields) != 24 THEN 'field_count'
        WHEN bad_column IS NOT NULL THEN 'bad_value'
    END AS reason
FROM split LEFT JOIN misfits USING (line_id)
