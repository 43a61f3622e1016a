-- Site-wide counts at three grains, by action and in total.
SELECT grain, date_trunc(grain, event_time)::TIMESTAMP AS bucket_start, action,
       count(*) AS event_count, count(DISTINCT user_id) AS user_count,
       count(DISTINCT video_id) AS video_count
FROM event_history, (VALUES ('minute'), ('hour'), ('day')) grains(grain)
WHERE event_time IS NOT NULL
GROUP BY GROUPING SETS ((grain, bucket_start, action), (grain, bucket_start))
