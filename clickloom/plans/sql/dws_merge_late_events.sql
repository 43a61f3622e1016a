-- One summary of all loads by the events' own day.
SELECT event_time::DATE AS own_date, video_id,
       count(*) FILTER (action = 'click') AS pv,
       count(DISTINCT user_id) AS uv,
       count(*) FILTER (action = 'like') AS like_count,
       count(*) FILTER (action = 'comment') AS comment_count,
       count(*) FILTER (action = 'share') AS share_count
FROM event_history
WHERE event_time IS NOT NULL
GROUP BY ALL
