-- The hot list of the messages that arrived on the run date.
SELECT event_date, video_id, count(*) FILTER (action = 'click') AS pv,
       row_number() OVER (ORDER BY pv DESC, video_id NULLS LAST)::INTEGER AS rank
FROM topic_events
WHERE is_valid AND event_date = '2026-03-30'
GROUP BY event_date, video_id
QUALIFY rank <= 10
