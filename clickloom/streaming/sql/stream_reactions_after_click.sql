-- The reactions that follow a click by the same user on the same video within half an hour.
SELECT partition_id, msg_offset, user_id, video_id, action, event_ts
FROM topic_events reaction
WHERE is_valid AND action <> 'click' AND EXISTS (
    SELECT 1 FROM topic_clicks click
    WHERE click.user_id = reaction.user_id AND click.video_id = reaction.video_id
      AND reaction.ts - click.ts BETWEEN 0 AND 1800
)
