-- Daily top tens by each of the other summary figures.
SELECT event_date, metric,
       row_number() OVER (
           PARTITION BY event_date, metric ORDER BY metric_value DESC, video_id NULLS LAST
       )::INTEGER AS rank,
       video_id, metric_value
FROM history_summary
UNPIVOT (metric_value FOR metric IN (uv, like_count, comment_count, share_count))
QUALIFY rank <= 10
