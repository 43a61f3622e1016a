-- Each distinct raw text of each date with its copies.
SELECT event_date, raw_json, count(*) AS copies FROM raw_events GROUP BY ALL
