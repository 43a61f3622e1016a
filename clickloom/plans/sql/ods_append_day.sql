-- The raw layer with the run date's payloads added.
SELECT raw_json, event_date FROM raw_events
UNION ALL
SELECT payload, '2026-03-29' FROM topic_messages WHERE arrived_at::DATE = DATE '2026-03-29'
