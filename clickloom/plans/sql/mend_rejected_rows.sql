-- Rejected rows that are valid once the user id is read loosely and the action is tidied.
WITH loose AS (
    SELECT *, coalesce(doc ->> '$.user_id', doc ->> '$.userId') AS user_text
    FROM landed_events
    WHERE NOT is_valid
),
mended AS (
    SELECT event_date, raw_json,
           CASE WHEN regexp_full_match(user_text, '-?[0-9]+')
                THEN TRY_CAST(user_text AS INTEGER) END AS user_id,
           video_id,
           lower(regexp_replace(action, '^[ \x09-\x0D]+|[ \x09-\x0D]+$', '', 'g')) AS action,
           event_ts
    FROM loose
)
SELECT * FROM mended
WHERE user_id IS NOT NULL AND action IN ('click', 'like', 'comment', 'share')
