-- Each date's verdict, and what is published for it once the passing dates have been replaced.
WITH verdicts AS (
    SELECT event_date,
           CASE WHEN 100 * count(*) FILTER (is_valid) >= 95 * count(*)
                 AND 100 * count(DISTINCT [raw_json]) >= 90 * count(*)
                THEN 'published' ELSE 'held' END AS status
    FROM landed_events
    GROUP BY event_date
),
passing AS (SELECT event_date FROM verdicts WHERE status = 'published'),
detail AS (
    SELECT event_date, video_id, action FROM event_history ANTI JOIN passing USING (event_date)
    UNION ALL
    SELECT event_date, video_id, action FROM landed_events SEMI JOIN passing USING (event_date)
    WHERE is_valid
),
videos AS (
    SELECT event_date, count(*) AS events, count(*) FILTER (action = 'click') AS pv,
           row_number() OVER (PARTITION BY event_date ORDER BY pv DESC) AS place
    FROM detail
    GROUP BY event_date, video_id
)
SELECT event_date, coalesce(status, 'untouched') AS status,
       coalesce(sum(events), 0)::BIGINT AS detail_rows,
       count(events) AS summary_rows,
       coalesce(sum(pv) FILTER (place <= 10), 0)::BIGINT AS hot_pv
FROM verdicts FULL JOIN videos USING (event_date)
GROUP BY ALL
