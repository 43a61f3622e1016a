-- Clicks by the age of the video, against the videos that have reached that age.
WITH used AS (
    SELECT *, min(day) OVER (PARTITION BY video_id) AS first_day, max(day) OVER () AS last_day
    FROM dated_history
    WHERE video_id IS NOT NULL
),
videos AS (SELECT DISTINCT video_id, last_day - first_day AS age_reached FROM used),
ages AS (
    SELECT (day - first_day)::INTEGER AS age_days, count(DISTINCT video_id) AS active_videos,
           count(*) FILTER (action = 'click') AS pv
    FROM used
    GROUP BY ALL
)
SELECT age_days, active_videos, count(*) AS eligible_videos, pv, pv / count(*) AS mean_pv
FROM ages JOIN videos ON age_reached >= age_days
GROUP BY age_days, active_videos, pv
