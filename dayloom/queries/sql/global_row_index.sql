-- The archive's first three columns, numbered from 0 in their order.
SELECT row_number() OVER (ORDER BY folder, file_name, line_no) - 1 AS row_index,
    folder, file_name, line_no
FROM event_lines
