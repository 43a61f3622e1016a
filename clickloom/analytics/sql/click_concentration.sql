-- All clicked videos in order, with running totals.
SELECT video_id, pv, row_number() OVER ranking AS rank,
       (sum(pv) OVER ranking)::BIGINT AS cumulative_pv,
       cumulative_pv / sum(pv) OVER () AS cumulative_share
FROM (SELECT video_id, count(*) AS pv FROM history_clicks GROUP BY ALL)
WINDOW ranking AS (ORDER BY pv DESC, video_id)
