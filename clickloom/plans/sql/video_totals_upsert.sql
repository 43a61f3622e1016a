-- Lifetime totals of each video.
SELECT video_id, min(event_date) AS first_date, max(event_date) AS last_date,
       count(*) AS active_days, sum(s.pv)::BIGINT AS pv, sum(like_count)::BIGINT AS like_count,
       sum(comment_count)::BIGINT AS comment_count, sum(share_count)::BIGINT AS share_count,
       max(s.pv) AS peak_pv, first(event_date ORDER BY s.pv DESC, event_date) AS peak_date
FROM history_summary s
WHERE video_id IS NOT NULL
GROUP BY video_id
