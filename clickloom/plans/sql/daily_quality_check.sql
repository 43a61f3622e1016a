-- Row counts of each landed day, and whether it is fit to be published.
SELECT event_date, count(*) AS raw_rows,
       count(*) FILTER (is_valid) AS valid_rows,
       count(*) FILTER (NOT is_valid) AS rejected_rows,
       count(*) FILTER (is_valid AND video_id IS NULL) AS no_video_rows,
       count(*) FILTER (is_valid AND ts IS NULL) AS no_time_rows,
       count(*) - count(DISTINCT [raw_json]) AS repeated_rows,
       rejected_rows * 20 <= raw_rows AND repeated_rows * 10 <= raw_rows AS passed
FROM landed_events
GROUP BY event_date
