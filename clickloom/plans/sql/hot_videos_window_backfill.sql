-- The five most clicked videos in windows of three widths.
WITH counts AS (
    SELECT width_seconds, video_id, count(*) AS pv,
           time_bucket(to_seconds(width_seconds), event_time, TIMESTAMP '1970-01-01')
               + to_seconds(width_seconds) AS window_end
    FROM history_clicks, (VALUES (10), (3600), (86400)) widths(width_seconds)
    WHERE event_time IS NOT NULL
    GROUP BY ALL
)
SELECT width_seconds, window_end,
       row_number() OVER (PARTITION BY width_seconds, window_end
                          ORDER BY pv DESC, video_id)::INTEGER
           AS rank,
       video_id, pv
FROM counts
QUALIFY rank <= 5
