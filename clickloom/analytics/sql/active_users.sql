-- Distinct users over the 1, 7 and 30 days that end with each loaded day.
WITH visits AS (
    SELECT DISTINCT user_id, day, min(day) OVER (PARTITION BY user_id) AS first_day
    FROM dated_history
)
SELECT event_date,
       count(DISTINCT user_id) FILTER (visits.day = loaded.day) AS dau,
       count(DISTINCT user_id) FILTER (visits.day > loaded.day - 7) AS wau,
       count(DISTINCT user_id) AS mau,
       count(DISTINCT user_id) FILTER (first_day = loaded.day) AS new_users
FROM (SELECT DISTINCT event_date, day FROM dated_history) loaded
JOIN visits ON visits.day BETWEEN loaded.day - 29 AND loaded.day
GROUP BY ALL
