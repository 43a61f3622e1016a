-- Each request with its verdict and the rows that its date has in each layer.
WITH judged AS (
    SELECT *, coalesce(regexp_full_match(run_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                       AND TRY_CAST(run_date AS DATE) >= DATE '0001-01-01', false) AS accepted
    FROM load_requests
),
days AS (
    SELECT event_date, count(*) AS messages, count(*) FILTER (is_valid) AS events,
           count(DISTINCT [video_id]) FILTER (is_valid) AS videos
    FROM topic_events
    GROUP BY ALL
)
SELECT request_id, run_date, CASE WHEN accepted THEN 'loaded' ELSE 'refused' END AS status,
       CASE WHEN accepted THEN coalesce(messages, 0) END AS raw_rows,
       CASE WHEN accepted THEN coalesce(events, 0) END AS detail_rows,
       CASE WHEN accepted THEN coalesce(videos, 0) END AS summary_rows,
       CASE WHEN accepted THEN least(coalesce(videos, 0), 10) END AS hot_rows
FROM judged LEFT JOIN days ON run_date = event_date
