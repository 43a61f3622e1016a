-- The valid messages with their positions.
SELECT partition_id, msg_offset, user_id, video_id, action, event_ts,
       make_timestamp(ts * 1000000) AS event_time, event_date
FROM topic_events
WHERE is_valid
