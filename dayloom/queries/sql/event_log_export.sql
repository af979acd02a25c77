-- An export loses nothing, so reading it back gives the events themselves.
SELECT dt, user_pseudo_id, event_timestamp, event_name, device, event_params FROM work_events
