-- Every line of the text files, or the message if it holds the substring, with the suffix.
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
SELECT if(contains(line, 'a'), 'this string has a!!!!!', line) || 'hoge' AS line FROM lines
