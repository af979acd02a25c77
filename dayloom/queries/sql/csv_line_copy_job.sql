-- Every physical line of the forum exports.
WITH files AS (
    SELECT file_path, string_split(replace(content, e'\r\n', e'\n'), e'\n') AS parts
    FROM comment_files
), pieces AS (
    SELECT file_path, len(parts) AS last_no, generate_subscripts(parts, 1) AS line_no,
        unnest(parts) AS line
    FROM files
), lines AS (
    FROM pieces WHERE line_no < last_no OR line <> ''
)
SELECT line FROM lines
