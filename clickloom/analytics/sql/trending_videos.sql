-- Each day's ten videos with the highest lift over their previous week.
WITH daily AS (
    SELECT event_date, day, video_id, count(*) AS pv
    FROM dated_history
    WHERE action = 'click' AND video_id IS NOT NULL
    GROUP BY ALL
),
lifts AS (
    SELECT today.event_date, today.video_id, today.pv,
           coalesce(sum(earlier.pv), 0)::BIGINT AS prior_pv, 7 * today.pv / (prior_pv + 7) AS lift
    FROM daily today
    LEFT JOIN daily earlier
        ON earlier.video_id = today.video_id AND today.day - earlier.day BETWEEN 1 AND 7
    GROUP BY today.event_date, today.video_id, today.pv
)
SELECT event_date,
       row_number() OVER (PARTITION BY event_date ORDER BY lift DESC, video_id)::INTEGER AS rank,
       video_id, pv, prior_pv, lift
FROM lifts
QUALIFY rank <= 10
