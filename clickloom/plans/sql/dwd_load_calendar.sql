-- Every day from the first load to the last, with the signs of a missing, doubled or short load.
WITH copied AS (
    SELECT day, user_id, event_ts - epoch(day)::HUGEINT AS second_of_day, count(*) AS copies
    FROM dated_history
    GROUP BY day, user_id, video_id, action, event_ts
),
by_user AS (
    SELECT day, sum(copies) AS row_count, 2 * count(*) FILTER (copies > 1) > count(*) AS repeats,
           max(second_of_day // 3600) FILTER (second_of_day BETWEEN 0 AND 86399) AS last_hour
    FROM copied
    GROUP BY day, user_id
),
evenings AS (
    SELECT day, since, count(last_hour) AS timed, count(*) FILTER (last_hour >= since) AS late
    FROM by_user, range(1, 24) AS hours(since)
    GROUP BY day, since
),
compared AS (
    SELECT *, (sum(late) OVER same - late + 24 - since) / (sum(timed) OVER same - timed + 24) AS usual
    FROM evenings
    WINDOW same AS (PARTITION BY since)
),
quiet AS (
    SELECT day, min(since)::INTEGER AS quiet_from_hour
    FROM compared
    WHERE usual >= 0.25 AND late <= 0.5 * timed * usual
      AND timed * usual - late >= 3.3 * sqrt(timed * usual * (1 - usual)) AND timed > 0
    GROUP BY day
),
calendar AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM copied
),
loads AS (
    SELECT day, coalesce(sum(row_count), 0)::BIGINT AS row_count, count(repeats) AS users,
           count(*) FILTER (repeats) AS repeating_users
    FROM calendar LEFT JOIN by_user USING (day)
    GROUP BY day
)
SELECT *,
       CASE WHEN row_count = 0 THEN 'missing'
            WHEN 2 * repeating_users > users THEN 'doubled'
            WHEN quiet_from_hour IS NOT NULL THEN 'cut_short'
            ELSE 'ok' END AS status
FROM loads LEFT JOIN quiet USING (day)
