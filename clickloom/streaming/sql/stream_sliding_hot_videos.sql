-- The five most clicked videos of each closed five-minute window.
WITH placed AS (
    SELECT video_id, ts - (ts % 60 + 60) % 60 + 60 * step AS last_ts
    FROM topic_clicks, range(1, 6) steps(step)
)
SELECT make_timestamp(last_ts * 1000000) AS window_end,
       row_number() OVER (PARTITION BY last_ts ORDER BY count(*) DESC, video_id)::INTEGER AS rank,
       video_id, count(*) AS pv
FROM placed
WHERE last_ts <= (SELECT max(ts) - 5 FROM topic_clicks)
GROUP BY last_ts, video_id
QUALIFY rank <= 5
