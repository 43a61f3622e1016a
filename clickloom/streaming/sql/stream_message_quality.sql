-- Rejected and mistimed messages of each minute of arrival.
WITH delayed AS (
    SELECT *, epoch(date_trunc('second', arrived_at))::BIGINT - ts AS delay,
           user_id IS NULL AND video_id IS NULL AND action IS NULL AND event_ts IS NULL AS is_blank
    FROM topic_events
)
SELECT date_trunc('minute', arrived_at) + INTERVAL 1 MINUTE AS window_end,
       count(*) AS messages,
       count(*) FILTER (is_blank) AS unreadable,
       count(*) FILTER (user_id IS NULL AND NOT is_blank) AS no_user,
       count(*) FILTER (user_id IS NOT NULL AND NOT is_valid) AS bad_action,
       count(*) FILTER (is_valid AND ts IS NULL) AS no_time,
       count(*) FILTER (is_valid AND delay > 5) AS behind,
       count(*) FILTER (is_valid AND delay < -5) AS ahead
FROM delayed
GROUP BY window_end
