-- The summary of the run date, with the ranks of its hot list.
WITH ranked AS (
    SELECT event_date, video_id, count(*) FILTER (action = 'click') AS pv,
           count(DISTINCT user_id) AS uv,
           row_number() OVER (ORDER BY pv DESC, video_id NULLS LAST)::INTEGER AS place
    FROM topic_events
    WHERE is_valid AND event_date = '2026-03-31'
    GROUP BY event_date, video_id
)
SELECT event_date, video_id, pv, uv, CASE WHEN place <= 10 THEN place END AS rank FROM ranked
