-- Visits: a pause of more than 30 minutes starts a new one.
WITH gaps AS (
    SELECT *, epoch_us(event_time) - lag(epoch_us(event_time)) OVER timeline AS gap
    FROM event_history
    WHERE event_time IS NOT NULL
    WINDOW timeline AS (PARTITION BY user_id ORDER BY event_time)
),
visits AS (
    SELECT *, count(*) FILTER (gap > 1800000000) OVER (PARTITION BY user_id ORDER BY event_time)
              AS visit
    FROM gaps
)
SELECT user_id, min(event_time) AS session_start, max(event_time) AS session_end,
       count(*) AS event_count, count(*) FILTER (action = 'click') AS click_count,
       count(DISTINCT video_id) AS video_count
FROM visits
GROUP BY user_id, visit
