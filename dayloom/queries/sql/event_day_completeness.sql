-- Every day from the first to the last with events, held against the median of the week before.
WITH loaded AS (
    SELECT dt, count(*) AS events FROM work_events GROUP BY dt
), calendar AS (
    SELECT unnest(generate_series(min(dt), max(dt), INTERVAL 1 DAY))::DATE AS dt FROM loaded
), days AS (
    SELECT dt, coalesce(events, 0) AS events, (
        SELECT median(earlier.events) FROM loaded AS earlier
        WHERE calendar.dt - earlier.dt BETWEEN 1 AND 7
    ) AS usual_events
    FROM calendar LEFT JOIN loaded USING (dt)
)
SELECT *,
    CASE WHEN events = 0 THEN 'missing'
        WHEN events < usual_events / 2 THEN 'low'
        WHEN events > usual_events * 2 THEN 'high'
        ELSE 'normal' END AS status
FROM days
