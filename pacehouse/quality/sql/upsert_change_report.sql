WITH both_sides AS (
    SELECT id AS activity, true AS is_staged, [COLUMNS(*)::VARCHAR] FROM staged_activities
    UNION ALL
    SELECT id, false, [COLUMNS(*)::VARCHAR] FROM activities
),
positions AS (
    SELECT column_name, row_number() OVER () AS position FROM (DESCRIBE FROM activities)
),
compared AS (
    SELECT
        activity, column_name,
        count(*) FILTER (is_staged) AS staged_rows,
        count(*) FILTER (NOT is_staged) AS deleted_rows,
        list(DISTINCT cell ORDER BY cell) FILTER (is_staged)
            IS DISTINCT FROM list(DISTINCT cell ORDER BY cell) FILTER (NOT is_staged) AS differs
    FROM both_sides UNPIVOT (cell FOR column_name IN (COLUMNS(* EXCLUDE (activity, is_staged))))
    GROUP BY ALL
)
SELECT
    activity AS id, staged_rows, deleted_rows,
    CASE WHEN deleted_rows = 0 THEN 'new' WHEN bool_or(differs) THEN 'changed' ELSE 'unchanged' END
        AS change_kind,
    CASE WHEN deleted_rows > 0
        THEN coalesce(string_agg(column_name, ',' ORDER BY position) FILTER (differs), '')
    END AS changed_columns
FROM compared JOIN positions USING (column_name)
WHERE activity IS NOT NULL AND staged_rows > 0
GROUP BY activity, staged_rows, deleted_rows
