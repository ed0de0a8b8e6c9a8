WITH loads AS (
    SELECT export_date, row_number() OVER (ORDER BY export_date) AS number
    FROM (SELECT DISTINCT export_date FROM export_lines)
),
versions (version_number, operation, export_date, last_load) AS (
    SELECT 0, 'initial', NULL::DATE, 0
    UNION ALL
    SELECT number, 'load', export_date, number FROM loads
    UNION ALL
    SELECT count(*) + 1, 'rollback', NULL, count(*) - 1 FROM loads HAVING count(*) > 0
),
arrivals AS (
    SELECT id, kudos_count, 0 AS number FROM activities
    UNION ALL
    SELECT id, kudos_count, number FROM ${good_records} JOIN loads USING (export_date)
),
contents AS (
    SELECT *
    FROM versions LEFT JOIN arrivals ON number <= last_load
    QUALIFY id IS NULL OR number = max(number) OVER (PARTITION BY version_number, id)
)
SELECT
    version_number::INTEGER AS version_number, operation, export_date,
    count(number) AS row_count,
    count(DISTINCT id) AS distinct_ids,
    coalesce(sum(kudos_count), 0)::BIGINT AS total_kudos
FROM contents
GROUP BY ALL
