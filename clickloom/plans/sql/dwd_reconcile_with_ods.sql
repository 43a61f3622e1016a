-- Per landed date, the valid events that the detail layer lacks or has in excess.
WITH expected AS (
    SELECT event_date, user_id, video_id, action, event_ts FROM landed_events WHERE is_valid
),
stored AS (
    SELECT event_date, user_id, video_id, action, event_ts
    FROM event_history
    WHERE event_date IN (SELECT event_date FROM raw_events)
),
tagged AS (
    SELECT event_date, 'expected' AS tag FROM expected
    UNION ALL SELECT event_date, 'stored' FROM stored
    UNION ALL SELECT event_date, 'missing' FROM (FROM expected EXCEPT ALL FROM stored)
    UNION ALL SELECT event_date, 'surplus' FROM (FROM stored EXCEPT ALL FROM expected)
)
SELECT event_date,
       count(*) FILTER (tag = 'expected') AS expected_rows,
       count(*) FILTER (tag = 'stored') AS stored_rows,
       count(*) FILTER (tag = 'missing') AS missing_rows,
       count(*) FILTER (tag = 'surplus') AS surplus_rows
FROM tagged
GROUP BY ALL
