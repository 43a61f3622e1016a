-- Hot-list entries with yesterday's rank and the length of their run.
WITH lists AS (
    SELECT event_date, day, video_id, count(*) FILTER (action = 'click') AS pv,
           row_number() OVER (PARTITION BY day ORDER BY pv DESC, video_id NULLS LAST)::INTEGER
               AS rank
    FROM dated_history
    GROUP BY event_date, day, video_id
    QUALIFY rank <= 10
),
runs AS (
    SELECT *, day - row_number() OVER (PARTITION BY video_id ORDER BY day)::INTEGER AS run
    FROM lists
)
SELECT runs.event_date, runs.rank, runs.video_id, runs.pv, yesterday.rank AS previous_rank,
       row_number() OVER (PARTITION BY runs.video_id, run ORDER BY runs.day)::INTEGER
           AS days_in_a_row
FROM runs
LEFT JOIN lists yesterday
    ON yesterday.video_id IS NOT DISTINCT FROM runs.video_id AND yesterday.day = runs.day - 1
