-- The malformed, anonymous and repeated lines of each file.
WITH checked AS (
    SELECT *,
        CASE WHEN json_valid(line) THEN json_type(line) <> 'OBJECT' ELSE true END AS is_bad,
        CASE WHEN NOT is_bad THEN coalesce(json_type(line, '$.user_pseudo_id'), '') END AS id_type
    FROM event_lines
)
SELECT folder, file_name,
    count(*) AS lines,
    count(*) FILTER (is_bad) AS bad_lines,
    min(line_no) FILTER (is_bad) AS first_bad_line,
    count(*) FILTER (id_type NOT IN ('VARCHAR', 'BIGINT', 'UBIGINT')) AS no_id_lines,
    count(*) - count(DISTINCT line) AS repeated_lines,
    bad_lines = 0 AS loadable
FROM checked
GROUP BY folder, file_name
