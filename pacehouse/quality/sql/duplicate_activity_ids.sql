WITH both_tables AS (
    SELECT 'activities' AS table_name, * FROM activities
    UNION ALL
    SELECT 'staged_activities', * FROM staged_activities
)
SELECT table_name, id, count(*) AS copies, count(DISTINCT both_tables) AS distinct_rows
FROM both_tables
GROUP BY table_name, id
HAVING copies > 1
