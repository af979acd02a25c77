-- One row per id, paid only if all its rows are.
SELECT user_pseudo_id,
    bool_and(coalesce(is_paid_user, false)) AS is_paid_user,
    count(*) AS source_rows,
    count(DISTINCT coalesce(is_paid_user::INT, -1)) > 1 AS conflicting
FROM app_users
WHERE user_pseudo_id IS NOT NULL
GROUP BY user_pseudo_id
