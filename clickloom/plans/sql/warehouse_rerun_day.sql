-- The summary with the run date from the topic and all other dates from the raw layer.
SELECT event_date, video_id,
       count(*) FILTER (action = 'click') AS pv,
       count(DISTINCT user_id) AS uv,
       count(*) FILTER (action = 'like') AS like_count,
       count(*) FILTER (action = 'comment') AS comment_count,
       count(*) FILTER (action = 'share') AS share_count
FROM message_events
WHERE is_valid AND (origin = 'topic') = (event_date = '2026-03-29')
GROUP BY ALL
