-- The unknown ids that equal a listed id but for ASCII case and outer spaces.
WITH spellings AS (
    SELECT user_pseudo_id, translate(
        regexp_replace(user_pseudo_id, '^ +| +$', '', 'g'),
        'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'
    ) AS spelling
    FROM (SELECT user_pseudo_id FROM work_events UNION SELECT user_pseudo_id FROM app_users)
), unknown AS (
    SELECT user_pseudo_id, count(*) AS events, count(DISTINCT dt) AS active_days,
        min(dt) AS first_dt, max(dt) AS last_dt
    FROM work_events ANTI JOIN app_users USING (user_pseudo_id)
    GROUP BY user_pseudo_id
), listed AS (
    SELECT spelling, count(*) AS candidates,
        CASE WHEN count(*) = 1 THEN min(user_pseudo_id) END AS listed_id
    FROM spellings SEMI JOIN app_users USING (user_pseudo_id)
    GROUP BY spelling
)
SELECT unknown.*, candidates, listed_id
FROM unknown JOIN spellings USING (user_pseudo_id) JOIN listed USING (spelling)
