SELECT DISTINCT dt, user_pseudo_id, event_timestamp, event_name, device, event_params
FROM work_events
