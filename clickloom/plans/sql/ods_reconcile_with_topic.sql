-- Per date, the copies that the raw layer lacks or has in excess of the topic.
WITH sent AS (SELECT event_date, raw_json FROM message_texts WHERE origin = 'topic'),
landed AS (SELECT event_date, raw_json FROM raw_events),
tagged AS (
    SELECT event_date, 'topic' AS tag FROM sent
    UNION ALL SELECT event_date, 'raw' FROM landed
    UNION ALL SELECT event_date, 'missing' FROM (FROM sent EXCEPT ALL FROM landed)
    UNION ALL SELECT event_date, 'surplus' FROM (FROM landed EXCEPT ALL FROM sent)
)
SELECT event_date,
       count(*) FILTER (tag = 'topic') AS topic_rows,
       count(*) FILTER (tag = 'raw') AS raw_rows,
       count(*) FILTER (tag = 'missing') AS missing_rows,
       count(*) FILTER (tag = 'surplus') AS surplus_rows
FROM tagged
GROUP BY ALL
