-- The rows of each load by the day on which their events happened.
WITH placed AS (
    SELECT event_date, day,
           CASE WHEN event_ts BETWEEN -62135596800 AND 253402300799
                THEN make_timestamp(event_ts * 1000000)::DATE END AS own_date
    FROM dated_history
)
SELECT event_date, own_date, (day - own_date)::INTEGER AS days_late, count(*) AS row_count,
       count(*) / sum(count(*)) OVER (PARTITION BY event_date) AS share_of_day
FROM placed
GROUP BY event_date, day, own_date
