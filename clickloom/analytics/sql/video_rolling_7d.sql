-- Each video's figures over the seven days that end with each loaded day.
SELECT loaded.event_date, video_id, count(*) FILTER (action = 'click') AS pv_7d,
       count(DISTINCT user_id) AS uv_7d, count(DISTINCT events.day) AS active_days
FROM (SELECT DISTINCT event_date, day FROM dated_history) loaded
JOIN dated_history events ON events.day BETWEEN loaded.day - 6 AND loaded.day
WHERE video_id IS NOT NULL
GROUP BY ALL
