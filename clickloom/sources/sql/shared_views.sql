-- Views over the snapshot tables, as a list of common table expressions.
message_texts AS NOT MATERIALIZED (
    SELECT 'topic' AS origin, partition_id, msg_offset, arrived_at, payload AS raw_json,
           strftime(arrived_at, '%Y-%m-%d') AS event_date
    FROM topic_messages
    UNION ALL
    SELECT 'raw', NULL, NULL, NULL, raw_json, event_date FROM raw_events
),
message_objects AS NOT MATERIALIZED (
    SELECT *, CASE WHEN json_type(TRY_CAST(raw_json AS JSON)) = 'OBJECT'
                   THEN TRY_CAST(raw_json AS JSON) END AS doc
    FROM message_texts
),
message_fields AS NOT MATERIALIZED (
    SELECT *,
           CASE WHEN json_type(doc, '$.user_id') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(doc ->> '$.user_id' AS INTEGER) END AS user_id,
           doc ->> '$.video_id' AS video_id,
           doc ->> '$.action' AS action,
           CASE WHEN json_type(doc, '$.timestamp') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(doc ->> '$.timestamp' AS BIGINT) END AS event_ts
    FROM message_objects
),
-- `ts` is the timestamp if it lies within the years 0001 to 9999.
message_events AS NOT MATERIALIZED (
    SELECT *,
           coalesce(user_id IS NOT NULL AND action IN ('click', 'like', 'comment', 'share'), false)
               AS is_valid,
           CASE WHEN event_ts BETWEEN -62135596800 AND 253402300799 THEN event_ts END AS ts
    FROM message_fields
),
topic_events AS (SELECT * FROM message_events WHERE origin = 'topic'),
landed_events AS (SELECT * FROM message_events WHERE origin = 'raw'),
-- Clicks that live jobs can place in time. `end_ts` is the end of their 10-second window.
topic_clicks AS (
    SELECT *, ts - (ts % 10 + 10) % 10 + 10 AS end_ts
    FROM topic_events
    WHERE action = 'click' AND video_id IS NOT NULL AND ts IS NOT NULL
),
dated_history AS (
    SELECT *, TRY_CAST(event_date AS DATE) AS day
    FROM event_history
    WHERE regexp_full_match(event_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      AND TRY_CAST(event_date AS DATE) >= DATE '0001-01-01'
),
history_summary AS (
    SELECT event_date, video_id,
           count(*) FILTER (action = 'click') AS pv,
           count(DISTINCT user_id) AS uv,
           count(*) FILTER (action = 'like') AS like_count,
           count(*) FILTER (action = 'comment') AS comment_count,
           count(*) FILTER (action = 'share') AS share_count
    FROM event_history
    GROUP BY ALL
),
history_clicks AS (SELECT * FROM event_history WHERE action = 'click' AND video_id IS NOT NULL),
audiences AS (
    SELECT video_id, user_id, count(*) OVER (PARTITION BY video_id) AS size
    FROM (SELECT DISTINCT video_id, user_id FROM history_clicks)
),
audience_overlaps AS (
    SELECT a.video_id, b.video_id AS other_video_id, a.size, b.size AS other_size,
           count(*) AS shared_users
    FROM audiences a JOIN audiences b ON a.user_id = b.user_id AND a.video_id <> b.video_id
    GROUP BY ALL
)
