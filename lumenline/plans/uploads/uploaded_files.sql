-- One row per uploaded file: layout, extension admitted, lines and data lines.
SELECT file_name, max(layout) AS layout, (contains(file_name, '.') AND lower(regexp_extract(file_name, '\.([^.]*)$', 1)) = 'csv') AS admitted,
       count(*) AS lines, count(CASE WHEN line_no <> 1 AND line <> '' THEN 1 END) AS data_lines
FROM upload_lines GROUP BY file_name
