-- Each user's activity and favourite video.
WITH favourites AS (
    SELECT user_id, video_id AS top_video_id
    FROM history_clicks
    GROUP BY user_id, video_id
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, video_id) = 1
)
SELECT user_id, min(event_date) AS first_date, max(event_date) AS last_date,
       count(DISTINCT event_date) AS active_days,
       count(*) FILTER (action = 'click') AS click_count,
       count(*) FILTER (action = 'like') AS like_count,
       count(*) FILTER (action = 'comment') AS comment_count,
       count(*) FILTER (action = 'share') AS share_count,
       count(DISTINCT video_id) AS video_count, top_video_id
FROM event_history LEFT JOIN favourites USING (user_id)
GROUP BY ALL
