-- The five most clicked videos of each closed 10-second window.
SELECT make_timestamp(end_ts * 1000000) AS window_end,
       row_number() OVER (PARTITION BY end_ts ORDER BY count(*) DESC, video_id)::INTEGER AS rank,
       video_id, count(*) AS pv
FROM topic_clicks
WHERE end_ts <= (SELECT max(ts) - 5 FROM topic_clicks)
GROUP BY end_ts, video_id
QUALIFY rank <= 5
