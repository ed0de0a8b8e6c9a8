SELECT * FROM activities ANTI JOIN staged_activities USING (id)
UNION ALL
SELECT * FROM staged_activities
