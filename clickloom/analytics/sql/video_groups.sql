-- For each video, all videos that links lead to.
WITH RECURSIVE links AS MATERIALIZED (
    SELECT video_id, other_video_id
    FROM audience_overlaps
    WHERE shared_users >= 3 AND 10 * shared_users >= 3 * (size + other_size - shared_users)
),
reach(video_id, reached) AS (
    SELECT DISTINCT video_id, video_id FROM audiences
    UNION
    SELECT reach.video_id, other_video_id FROM reach JOIN links ON links.video_id = reached
)
SELECT video_id, min(reached) AS group_id, count(*) AS group_size FROM reach GROUP BY video_id
