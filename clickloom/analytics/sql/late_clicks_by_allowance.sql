-- Per day of arrival, the clicks that each allowance would drop because their window has closed.
WITH clocked AS (
    SELECT *, max(ts) OVER (
                  ORDER BY epoch_us(arrived_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
              ) AS latest_ts
    FROM topic_clicks
    WHERE is_valid
),
tried AS (SELECT *, unnest([0, 5, 15, 60, 300, 3600, 86400]) AS allowance_seconds FROM clocked)
SELECT event_date, allowance_seconds,
       count(*) AS clicks,
       count(*) FILTER (latest_ts >= end_ts + allowance_seconds) AS late_clicks,
       late_clicks / clicks AS late_share
FROM tried
GROUP BY event_date, allowance_seconds
