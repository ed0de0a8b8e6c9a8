-- The newest message of each activity.
SELECT *
FROM activity_feed
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at DESC, message_id DESC) = 1
