-- The users of each cohort who are active on each day after its first.
WITH users AS (
    SELECT user_id, min(day) AS cohort_date, count(*) OVER (PARTITION BY min(day)) AS cohort_users
    FROM dated_history
    GROUP BY user_id
)
SELECT cohort_date, (day - cohort_date)::INTEGER AS day_offset, cohort_users,
       count(DISTINCT user_id) AS retained_users, retained_users / cohort_users AS retention
FROM dated_history JOIN users USING (user_id)
GROUP BY cohort_date, day_offset, cohort_users
