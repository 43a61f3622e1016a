-- The detail layer summed up per day and video.
SELECT * FROM history_summary
