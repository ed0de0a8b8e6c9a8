SELECT * FROM activities SEMI JOIN staged_activities USING (id)
