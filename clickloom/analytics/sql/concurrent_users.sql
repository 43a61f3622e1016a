-- Each hour's peak and total of users online, counted second by second.
WITH moments AS (
    SELECT DISTINCT user_id, epoch(date_trunc('second', event_time))::BIGINT AS at_second
    FROM event_history
    WHERE event_time IS NOT NULL
),
online AS (
    SELECT at_second + later AS tick, count(DISTINCT user_id) AS users
    FROM moments, range(300) AS span(later)
    WHERE tick <= 253402300799
    GROUP BY tick
)
SELECT make_timestamp((tick - (tick % 3600 + 3600) % 3600) * 1000000) AS hour_start,
       max(users) AS peak_users,
       make_timestamp(first(tick ORDER BY users DESC, tick) * 1000000) AS peak_at,
       sum(users)::BIGINT AS user_seconds
FROM online
GROUP BY hour_start
