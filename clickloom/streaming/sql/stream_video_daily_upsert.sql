-- The summary by day of arrival.
SELECT event_date, video_id,
       count(*) FILTER (action = 'click') AS pv,
       count(DISTINCT user_id) AS uv,
       count(*) FILTER (action = 'like') AS like_count,
       count(*) FILTER (action = 'comment') AS comment_count,
       count(*) FILTER (action = 'share') AS share_count
FROM topic_events
WHERE is_valid
GROUP BY ALL
