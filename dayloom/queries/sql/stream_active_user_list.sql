-- Every pair of day and id, once.
SELECT DISTINCT dt, user_pseudo_id FROM work_events WHERE user_pseudo_id IS NOT NULL
