-- The events that have all four required values.
SELECT dt, user_pseudo_id, event_timestamp, event_name
FROM work_events
WHERE user_pseudo_id IS NOT NULL AND event_timestamp IS NOT NULL AND event_name IS NOT NULL
