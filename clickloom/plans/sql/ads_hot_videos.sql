-- The ten most clicked videos of each day.
SELECT event_date, video_id, pv,
       row_number() OVER (PARTITION BY event_date ORDER BY pv DESC, video_id NULLS LAST)::INTEGER
           AS rank
FROM history_summary
QUALIFY rank <= 10
