WITH cells AS (
    FROM (
        SELECT 'activities' AS table_name, COLUMNS(*)::VARCHAR FROM activities
        UNION ALL
        SELECT 'staged_activities', COLUMNS(*)::VARCHAR FROM staged_activities
    ) UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (table_name))))
),
typed AS (
    SELECT
        table_name, column_name, column_type, text,
        cells.table_name IS NOT NULL AS is_cell,
        CASE column_type
            WHEN 'VARCHAR' THEN NULL
            WHEN 'TIMESTAMP' THEN epoch_us(try_cast(text AS TIMESTAMP)) / 1e6
            ELSE try_cast(text AS DOUBLE)
        END AS number
    FROM (
        SELECT unnest(['activities', 'staged_activities']) AS table_name, column_name, column_type
        FROM (DESCRIBE FROM activities)
    ) LEFT JOIN cells USING (table_name, column_name)
)
SELECT
    table_name, column_name,
    count(*) FILTER (is_cell) AS row_count,
    row_count - count(text) AS null_count,
    count(DISTINCT if(number = 0, '0', text)) AS distinct_count,
    min(number) AS min_number,
    max(number) AS max_number,
    (max(length(text)) FILTER (column_type = 'VARCHAR'))::INTEGER AS max_length
FROM typed
GROUP BY table_name, column_name
