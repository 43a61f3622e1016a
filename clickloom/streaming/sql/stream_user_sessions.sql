-- The visits that the clock has closed.
WITH kept AS (SELECT user_id, action, ts FROM topic_events WHERE is_valid AND ts IS NOT NULL),
gaps AS (SELECT *, ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) AS gap FROM kept),
visits AS (
    SELECT *, count(*) FILTER (gap > 1800) OVER (PARTITION BY user_id ORDER BY ts) AS visit
    FROM gaps
)
SELECT user_id, make_timestamp(min(ts) * 1000000) AS session_start,
       make_timestamp(max(ts) * 1000000) AS session_end, count(*) AS event_count,
       count(*) FILTER (action = 'click') AS click_count
FROM visits
GROUP BY user_id, visit
HAVING max(ts) <= (SELECT max(ts) - 1805 FROM kept)
