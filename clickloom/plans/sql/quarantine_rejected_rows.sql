-- The raw rows that cleaning drops, each with the first reason that applies.
SELECT event_date, raw_json,
       CASE WHEN user_id IS NULL AND video_id IS NULL AND action IS NULL AND event_ts IS NULL
                THEN 'unreadable'
            WHEN user_id IS NULL THEN 'no_user'
            ELSE 'bad_action' END AS reason
FROM landed_events
WHERE NOT is_valid
