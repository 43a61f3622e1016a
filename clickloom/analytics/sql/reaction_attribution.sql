-- Each reaction with the latest click at most 30 minutes before it.
WITH matched AS (
    SELECT user_id, video_id, action, event_time, (
        SELECT max(click.event_time) FROM history_clicks click
        WHERE click.user_id = reaction.user_id AND click.video_id = reaction.video_id
          AND epoch_us(reaction.event_time) - epoch_us(click.event_time) BETWEEN 0 AND 1800000000
    ) AS click_time
    FROM event_history reaction
    WHERE action IN ('like', 'comment', 'share')
)
SELECT *, (epoch_us(event_time) - epoch_us(click_time)) // 1000000 AS seconds_after_click
FROM matched
