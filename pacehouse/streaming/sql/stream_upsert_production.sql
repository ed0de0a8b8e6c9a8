SELECT * FROM activities ANTI JOIN activity_feed USING (id)
UNION ALL
SELECT * EXCLUDE (message_id, received_at) FROM ${latest_messages}
