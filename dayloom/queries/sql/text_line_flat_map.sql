-- The words of every line of the text files, numbered.
WITH files AS (
    SELECT file_path, string_split(replace(content, e'\r\n', e'\n'), e'\n') AS parts
    FROM text_files
), pieces AS (
    SELECT file_path, len(parts) AS last_no, generate_subscripts(parts, 1) AS line_no,
        unnest(parts) AS line
    FROM files
), lines AS (
    FROM pieces WHERE line_no < last_no OR line <> ''
)
SELECT file_path, line_no, generate_subscripts(words, 1) AS piece_no, unnest(words) AS piece
FROM (SELECT *, regexp_extract_all(line, '[^ \t]+') AS words FROM lines)
