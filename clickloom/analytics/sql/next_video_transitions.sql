-- Moves between neighbouring clicks of one visit.
WITH steps AS (
    SELECT user_id, video_id, lead(video_id) OVER timeline AS next_video_id,
           lead(epoch_us(event_time)) OVER timeline - epoch_us(event_time) AS gap
    FROM history_clicks
    WHERE event_time IS NOT NULL
    WINDOW timeline AS (PARTITION BY user_id ORDER BY event_time, video_id)
)
SELECT video_id, next_video_id, count(*) AS move_count, count(DISTINCT user_id) AS user_count,
       count(*) / sum(count(*)) OVER (PARTITION BY video_id) AS move_share
FROM steps
WHERE video_id <> next_video_id AND gap <= 1800000000
GROUP BY video_id, next_video_id
