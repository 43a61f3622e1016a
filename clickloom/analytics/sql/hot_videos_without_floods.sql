-- The hot list without the users who clicked one video over 30 times in a minute of that date.
WITH bursts AS (
    SELECT event_date, user_id
    FROM history_clicks
    WHERE event_time IS NOT NULL
    GROUP BY event_date, user_id, video_id, date_trunc('minute', event_time)
    HAVING count(*) > 30
),
counts AS (
    SELECT event_date, video_id, count(*) FILTER (floods IS NULL) AS pv, count(*) AS all_pv
    FROM history_clicks
    LEFT JOIN (SELECT DISTINCT *, true AS floods FROM bursts) USING (event_date, user_id)
    GROUP BY ALL
)
SELECT event_date,
       row_number() OVER (PARTITION BY event_date ORDER BY pv DESC, video_id)::INTEGER AS rank,
       video_id, pv, all_pv
FROM counts
QUALIFY rank <= 10
