-- The hot lists after the landed dates of the range have replaced their old detail.
WITH landed AS (
    SELECT * FROM landed_events
    WHERE event_date IN (
        SELECT strftime(DATE '2026-03-22' + n::INTEGER, '%Y-%m-%d') FROM range(8) r(n)
    )
),
detail AS (
    SELECT event_date, video_id, action FROM landed WHERE is_valid
    UNION ALL
    SELECT event_date, video_id, action FROM event_history
    WHERE event_date NOT IN (SELECT event_date FROM landed)
)
SELECT event_date, video_id, count(*) FILTER (action = 'click') AS pv,
       row_number() OVER (PARTITION BY event_date ORDER BY pv DESC, video_id NULLS LAST)::INTEGER
           AS rank
FROM detail
GROUP BY event_date, video_id
QUALIFY rank <= 10
