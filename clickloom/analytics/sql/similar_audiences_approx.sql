-- Pairs of videos with at least five users each and a Jaccard similarity of 0.3 or more.
SELECT video_id, other_video_id, shared_users,
       shared_users / (size + other_size - shared_users) AS similarity
FROM audience_overlaps
WHERE video_id < other_video_id AND size >= 5 AND other_size >= 5
  AND 10 * shared_users >= 3 * (size + other_size - shared_users)
