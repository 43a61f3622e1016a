-- The summary of each week and month, ranked.
WITH periods AS (
    SELECT period_kind, date_trunc(period_kind, day)::DATE AS period_start, video_id,
           count(*) FILTER (action = 'click') AS pv,
           count(DISTINCT user_id) AS uv,
           count(*) FILTER (action = 'like') AS like_count,
           count(*) FILTER (action = 'comment') AS comment_count,
           count(*) FILTER (action = 'share') AS share_count
    FROM dated_history, (VALUES ('week'), ('month')) kinds(period_kind)
    GROUP BY ALL
)
SELECT *, row_number() OVER (
              PARTITION BY period_kind, period_start ORDER BY pv DESC, video_id NULLS LAST
          )::INTEGER AS rank
FROM periods
