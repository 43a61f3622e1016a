-- The top-level fields of each day with their JSON types.
WITH fields AS (
    SELECT event_date, unnest(json_keys(doc)) AS field_name, unnest(json_type(doc, '$.*')) AS kind,
           unnest(json_extract_string(doc, '$.*')) AS spelling
    FROM landed_events
    UNION ALL
    SELECT event_date, NULL, 'UNREADABLE', NULL FROM landed_events WHERE doc IS NULL
)
SELECT event_date, field_name,
       CASE WHEN kind = 'VARCHAR' THEN 'string'
            WHEN regexp_full_match(spelling, '-?[0-9]+') THEN 'integer'
            WHEN kind = 'DOUBLE' THEN 'decimal'
            ELSE lower(kind) END AS json_type,
       coalesce(field_name IN ('user_id', 'video_id', 'action', 'timestamp'), false) AS declared,
       count(*) AS row_count
FROM fields
GROUP BY ALL
