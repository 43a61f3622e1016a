-- The ten videos that share most users with each video.
SELECT video_id,
       row_number() OVER (PARTITION BY video_id ORDER BY shared_users DESC, other_video_id)::INTEGER
           AS rank,
       other_video_id, shared_users, shared_users / size AS overlap
FROM audience_overlaps
QUALIFY rank <= 10
