-- Each day's counts under the per-row and the per-user rule.
WITH visits AS (
    SELECT dt, user_pseudo_id,
        count(app_users.user_pseudo_id) AS listed,
        count(*) FILTER (is_paid_user) AS paid,
        count(*) FILTER (NOT is_paid_user) AS free
    FROM (SELECT DISTINCT dt, user_pseudo_id FROM work_events)
    LEFT JOIN app_users USING (user_pseudo_id)
    GROUP BY ALL
)
SELECT dt,
    count(user_pseudo_id) AS active_ids,
    count(user_pseudo_id) FILTER (listed = 0) AS unknown_ids,
    sum(paid)::BIGINT AS row_paid,
    sum(free)::BIGINT AS row_free,
    count(*) FILTER (listed > 0 AND paid = listed) AS user_paid,
    count(*) FILTER (paid < listed) AS user_free,
    count(*) FILTER (listed > 1) AS repeated_ids,
    count(*) FILTER (paid + free < listed) AS null_flag_ids
FROM visits
GROUP BY dt
