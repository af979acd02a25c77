-- Events by their delay in days, and the share that each allowed lateness would count.
WITH delays AS (
    SELECT (dt - (event_timestamp + INTERVAL 9 HOUR)::DATE)::INT AS delay_days FROM work_events
)
SELECT delay_days, count(*) AS events,
    CASE WHEN delay_days >= 0 THEN (
        SELECT count(*) FILTER (other.delay_days BETWEEN 0 AND delays.delay_days) / count(*)
        FROM delays AS other
    ) END AS share_kept
FROM delays
GROUP BY delay_days
