-- Each user's status on every day since they were first seen, in runs of equal status.
WITH sightings AS (SELECT DISTINCT user_id, day FROM dated_history),
newest AS (SELECT max(day) AS last_day FROM sightings),
user_days AS (
    SELECT user_id, unnest(generate_series(min(day), max(last_day), INTERVAL 1 DAY))::DATE AS day
    FROM sightings, newest
    GROUP BY user_id
),
statuses AS (
    SELECT d.user_id, d.day,
           CASE WHEN d.day - s.day < 7 THEN 'active' WHEN d.day - s.day < 30 THEN 'idle'
                ELSE 'lost' END AS status
    FROM user_days d ASOF JOIN sightings s ON d.user_id = s.user_id AND d.day >= s.day
),
runs AS (
    SELECT *, day - (row_number() OVER (PARTITION BY user_id, status ORDER BY day))::INTEGER AS run
    FROM statuses
)
SELECT user_id, status, min(day) AS valid_from, nullif(max(day), max(last_day)) AS valid_to
FROM runs, newest
GROUP BY user_id, status, run
