-- Events and user rows side by side under each id, null being an ordinary key.
WITH played AS (
    SELECT user_pseudo_id AS id, count(*) AS events, list_sort(list(DISTINCT dt)) AS days
    FROM work_events
    GROUP BY id
), listed AS (
    SELECT user_pseudo_id AS id, count(*) AS user_rows,
        list(is_paid_user ORDER BY is_paid_user NULLS FIRST) AS flags
    FROM app_users
    GROUP BY id
)
SELECT coalesce(played.id, listed.id) AS user_pseudo_id,
    coalesce(events, 0) AS events,
    coalesce(user_rows, 0) AS user_rows,
    coalesce(days, []) AS active_days,
    coalesce(flags, []) AS paid_flags
FROM played FULL JOIN listed ON played.id IS NOT DISTINCT FROM listed.id
