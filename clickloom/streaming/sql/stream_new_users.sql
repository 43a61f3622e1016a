-- The first valid message of each user whom the history does not know.
SELECT user_id, arrived_at AS first_arrived_at, video_id AS first_video_id, action AS first_action
FROM topic_events
WHERE is_valid AND user_id NOT IN (SELECT user_id FROM event_history)
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY arrived_at, partition_id, msg_offset) = 1
