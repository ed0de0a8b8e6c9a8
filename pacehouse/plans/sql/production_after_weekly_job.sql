WITH extracted AS (SELECT * EXCLUDE (request_id) FROM ${extract_new_activities})
SELECT * FROM activities ANTI JOIN extracted USING (id)
UNION ALL
SELECT * FROM extracted
