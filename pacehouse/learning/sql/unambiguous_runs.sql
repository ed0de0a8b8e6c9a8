-- The dated runs whose id occurs exactly once in the table.
SELECT *
FROM activities
QUALIFY count(id) OVER (PARTITION BY id) = 1 AND type = 'Run' AND start_date IS NOT NULL
