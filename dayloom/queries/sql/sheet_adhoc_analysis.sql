-- The cells and totals of the three engagement pivots.
WITH flags AS (
    SELECT user_pseudo_id, bool_and(coalesce(is_paid_user, false)) AS is_paid_user
    FROM app_users
    GROUP BY user_pseudo_id
), activity AS (
    SELECT user_pseudo_id, event_name, device.platform AS platform,
        date_trunc('week', dt)::DATE::VARCHAR AS week,
        CASE is_paid_user WHEN true THEN 'paid' WHEN false THEN 'free' ELSE 'unlisted' END AS kind
    FROM work_events LEFT JOIN flags USING (user_pseudo_id)
    WHERE user_pseudo_id IS NOT NULL
), labelled (sheet, row_label, column_label, id) AS (
    SELECT 'week by user type', week, kind, user_pseudo_id FROM activity
    UNION ALL
    SELECT 'event by user type', event_name, kind, user_pseudo_id FROM activity
    UNION ALL
    SELECT 'paid users'' week by platform', week, platform, user_pseudo_id
    FROM activity
    WHERE kind = 'paid'
)
SELECT sheet, row_label, column_label,
    grouping(row_label) = 1 AS all_rows,
    grouping(column_label) = 1 AS all_columns,
    count(*) AS events,
    count(DISTINCT id) AS users,
    events / users AS events_per_user
FROM labelled
GROUP BY sheet, CUBE (row_label, column_label)
