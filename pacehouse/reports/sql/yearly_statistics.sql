-- The monthly figures, with every run moved to the January of its year.
WITH moved AS (SELECT * REPLACE (date_trunc('year', start_date) AS start_date) FROM activities)
SELECT year(activity_month)::INTEGER AS activity_year, * EXCLUDE (activity_month)
FROM (WITH activities AS (FROM moved) FROM ${monthly_statistics})
ORDER BY activity_year NULLS LAST
