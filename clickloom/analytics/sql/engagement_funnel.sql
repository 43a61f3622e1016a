-- Users who reach each step from click to like to comment or share.
WITH clicked AS (
    SELECT *, min(event_time) FILTER (action = 'click') OVER (PARTITION BY user_id, video_id)
              AS step_one
    FROM event_history
    WHERE video_id IS NOT NULL AND event_time IS NOT NULL
),
liked AS (
    SELECT *, min(event_time) FILTER (action = 'like' AND event_time >= step_one)
                  OVER (PARTITION BY user_id, video_id) AS step_two
    FROM clicked
    WHERE step_one IS NOT NULL
)
SELECT video_id, count(DISTINCT user_id) AS clicked_users,
       count(DISTINCT user_id) FILTER (step_two IS NOT NULL) AS liked_users,
       count(DISTINCT user_id) FILTER (action = 'comment' AND event_time >= step_two)
           AS commented_users,
       count(DISTINCT user_id) FILTER (action = 'share' AND event_time >= step_two) AS shared_users
FROM liked
GROUP BY video_id
