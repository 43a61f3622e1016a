-- Closed minutes with at least ten clicks on a video and three times those of the minute before.
WITH minutes AS (
    SELECT video_id, ts - (ts % 60 + 60) % 60 + 60 AS last_ts, count(*) AS pv
    FROM topic_clicks
    WHERE is_valid
    GROUP BY ALL
)
SELECT make_timestamp(this.last_ts * 1000000) AS window_end, this.video_id, this.pv,
       coalesce(earlier.pv, 0) AS previous_pv
FROM minutes this
LEFT JOIN minutes earlier
    ON earlier.video_id = this.video_id AND earlier.last_ts = this.last_ts - 60
WHERE this.pv >= 10 AND this.pv >= 3 * previous_pv
  AND this.last_ts <= (SELECT max(ts) - 5 FROM topic_clicks WHERE is_valid)
