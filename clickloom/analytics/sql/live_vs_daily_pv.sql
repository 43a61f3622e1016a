-- Clicks by day of arrival against clicks by their own day, in time or late.
WITH clocked AS (
    SELECT *, max(ts) OVER (
                  ORDER BY epoch_us(arrived_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
              ) AS latest_ts
    FROM topic_clicks
    WHERE is_valid
),
tagged AS (
    SELECT make_timestamp(ts * 1000000)::DATE AS day, video_id,
           CASE WHEN latest_ts >= end_ts + 5 THEN 'late' ELSE 'live' END AS tag
    FROM clocked
    UNION ALL
    SELECT arrived_at::DATE, video_id, 'daily'
    FROM topic_events
    WHERE is_valid AND action = 'click' AND video_id IS NOT NULL
)
SELECT day, video_id, count(*) FILTER (tag = 'daily') AS daily_pv,
       count(*) FILTER (tag = 'live') AS live_pv, count(*) FILTER (tag = 'late') AS late_pv,
       daily_pv - live_pv AS difference
FROM tagged
GROUP BY day, video_id
