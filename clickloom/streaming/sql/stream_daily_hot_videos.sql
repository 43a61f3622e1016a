-- The hot list of each day of arrival.
SELECT event_date, video_id, count(*) FILTER (action = 'click') AS pv,
       row_number() OVER (PARTITION BY event_date ORDER BY pv DESC, video_id NULLS LAST)::INTEGER
           AS rank
FROM topic_events
WHERE is_valid
GROUP BY event_date, video_id
QUALIFY rank <= 10
