-- Clicks and clickers per video in each closed 10-second window.
SELECT video_id, count(*) AS pv, count(DISTINCT user_id) AS uv,
       make_timestamp(end_ts * 1000000) AS window_end
FROM topic_clicks
WHERE is_valid AND end_ts <= (SELECT max(ts) - 5 FROM topic_clicks WHERE is_valid)
GROUP BY ALL
