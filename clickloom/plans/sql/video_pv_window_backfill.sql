-- Clicks and clickers per video in windows of three widths.
SELECT width_seconds, video_id, count(*) AS pv, count(DISTINCT user_id) AS uv,
       time_bucket(to_seconds(width_seconds), event_time, TIMESTAMP '1970-01-01')
           + to_seconds(width_seconds) AS window_end
FROM history_clicks, (VALUES (10), (3600), (86400)) widths(width_seconds)
WHERE event_time IS NOT NULL
GROUP BY ALL
