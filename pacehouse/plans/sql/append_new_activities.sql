SELECT DISTINCT * FROM staged_activities ANTI JOIN activities USING (id) WHERE id IS NOT NULL
