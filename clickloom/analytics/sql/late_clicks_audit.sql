-- Clicks that arrive after a click at least five seconds past their window's end.
WITH clocked AS (
    SELECT *, max(ts) OVER (
                  ORDER BY epoch_us(arrived_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
              ) AS latest_ts
    FROM topic_clicks
    WHERE is_valid
)
SELECT partition_id, msg_offset, user_id, video_id, event_ts,
       make_timestamp(end_ts * 1000000) AS window_end, latest_ts - ts AS seconds_behind
FROM clocked
WHERE latest_ts >= end_ts + 5
