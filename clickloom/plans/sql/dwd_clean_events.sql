-- The valid events of the raw layer.
SELECT user_id, video_id, action, event_ts, make_timestamp(ts * 1000000) AS event_time, event_date
FROM landed_events
WHERE is_valid
