-- Item description upload rows with status, first failed check and the item rows each accepted row updates.
WITH l AS (
    SELECT file_name, line_no, layout, fields, coalesce(len(fields) = CASE layout WHEN 'ad_spend' THEN 6 WHEN 'allowance' THEN 4 WHEN 'led_expense' THEN 2 WHEN 'comp_shop' THEN 4 WHEN 'item_credit' THEN 3 WHEN 'po_price' THEN 4 WHEN 'item_description' THEN 2 WHEN 'item_dimension' THEN 8 END, false) AS width_ok
    FROM (SELECT file_name, line_no, layout, list_transform(list_transform(regexp_extract_all(',' || line, ', *("(?:[^"]|"")*"[^,]*|"(?:[^"]|"")*$|[^,]*)', 1), lambda r: nullif(CASE WHEN starts_with(r, '"') THEN replace(regexp_extract(r, '^"((?:[^"]|"")*)', 1), '""', '"') || regexp_extract(r, '^"(?:[^"]|"")*"(.*)$', 1) ELSE r END, '')), lambda x: CASE WHEN x IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE x END) AS fields
          FROM upload_lines
          WHERE layout IN ('item_description') AND line_no <> 1 AND line <> '' AND (contains(file_name, '.') AND lower(regexp_extract(file_name, '\.([^.]*)$', 1)) = 'csv')) s
),
counts AS (SELECT item_number, count(*) AS n FROM item_master GROUP BY item_number),
checked AS (
    SELECT l.*, l.fields[1] AS item_number, l.fields[2] AS description, k.n,
           CASE WHEN NOT width_ok THEN 'width' WHEN k.n IS NULL THEN 'unknown_item'
                WHEN l.fields[2] IS NULL THEN 'blank_description' END AS reason
    FROM l LEFT JOIN counts k ON k.item_number = l.fields[1]
)
SELECT file_name, line_no, item_number, description,
       CASE WHEN reason IS NULL THEN 'accepted' ELSE 'rejected' END AS status, reason,
       CAST(CASE WHEN reason IS NULL THEN n ELSE 0 END AS BIGINT) AS rows_updated
FROM checked
