-- The distinct timed events.
SELECT DISTINCT user_id, video_id, action, event_ts
FROM topic_events
WHERE is_valid AND ts IS NOT NULL
