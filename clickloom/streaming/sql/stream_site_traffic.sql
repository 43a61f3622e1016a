-- Site totals of each closed minute.
WITH kept AS (
    SELECT *, ts - (ts % 60 + 60) % 60 + 60 AS last_ts FROM topic_events WHERE is_valid
)
SELECT make_timestamp(last_ts * 1000000) AS window_end,
       count(*) FILTER (action = 'click') AS pv,
       count(DISTINCT user_id) AS uv,
       count(*) FILTER (action = 'like') AS like_count,
       count(*) FILTER (action = 'comment') AS comment_count,
       count(*) FILTER (action = 'share') AS share_count
FROM kept
WHERE last_ts <= (SELECT max(ts) - 5 FROM kept)
GROUP BY ALL
