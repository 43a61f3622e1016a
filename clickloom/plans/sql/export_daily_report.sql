-- Each day's hot list with its summary figures and reactions per click.
SELECT event_date,
       row_number() OVER (PARTITION BY event_date ORDER BY pv DESC, video_id NULLS LAST)::INTEGER
           AS rank,
       video_id, pv, uv, like_count, comment_count, share_count,
       (like_count + comment_count + share_count) / nullif(pv, 0) AS engagement_rate
FROM history_summary
QUALIFY rank <= 10
