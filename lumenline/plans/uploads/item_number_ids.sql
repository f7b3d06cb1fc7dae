-- Every item number text used in uploads with each matching master-organization id.
WITH l AS (
    SELECT file_name, line_no, layout, fields, coalesce(len(fields) = CASE layout WHEN 'ad_spend' THEN 6 WHEN 'allowance' THEN 4 WHEN 'led_expense' THEN 2 WHEN 'comp_shop' THEN 4 WHEN 'item_credit' THEN 3 WHEN 'po_price' THEN 4 WHEN 'item_description' THEN 2 WHEN 'item_dimension' THEN 8 END, false) AS width_ok
    FROM (SELECT file_name, line_no, layout, list_transform(regexp_extract_all(',' || line, ', *("(?:[^"]|"")*"[^,]*|"(?:[^"]|"")*$|[^,]*)', 1), lambda r: nullif(CASE WHEN starts_with(r, '"') THEN replace(regexp_extract(r, '^"((?:[^"]|"")*)', 1), '""', '"') || regexp_extract(r, '^"(?:[^"]|"")*"(.*)$', 1) ELSE r END, '')) AS fields
          FROM upload_lines
          WHERE layout IN ('ad_spend', 'allowance', 'led_expense', 'comp_shop', 'item_credit', 'po_price') AND line_no <> 1 AND line <> '' AND (contains(file_name, '.') AND lower(regexp_extract(file_name, '\.([^.]*)$', 1)) = 'csv')) s
),
n AS (
    SELECT file_name, line_no, layout, fields, coalesce(len(fields) = CASE layout WHEN 'ad_spend' THEN 6 WHEN 'allowance' THEN 4 WHEN 'led_expense' THEN 2 WHEN 'comp_shop' THEN 4 WHEN 'item_credit' THEN 3 WHEN 'po_price' THEN 4 WHEN 'item_description' THEN 2 WHEN 'item_dimension' THEN 8 END, false) AS width_ok
    FROM (SELECT file_name, line_no, layout, list_transform(list_transform(regexp_extract_all(',' || line, ', *("(?:[^"]|"")*"[^,]*|"(?:[^"]|"")*$|[^,]*)', 1), lambda r: nullif(CASE WHEN starts_with(r, '"') THEN replace(regexp_extract(r, '^"((?:[^"]|"")*)', 1), '""', '"') || regexp_extract(r, '^"(?:[^"]|"")*"(.*)$', 1) ELSE r END, '')), lambda x: CASE WHEN x IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE x END) AS fields
          FROM upload_lines
          WHERE layout IN ('item_description', 'item_dimension') AND line_no <> 1 AND line <> '' AND (contains(file_name, '.') AND lower(regexp_extract(file_name, '\.([^.]*)$', 1)) = 'csv')) s
),
texts AS (
    SELECT CASE WHEN layout IN ('item_credit', 'po_price') THEN fields[2]
                WHEN layout IN ('ad_spend', 'led_expense', 'comp_shop') THEN fields[1] END AS item_number FROM l
    UNION
    SELECT fields[1] FROM n
)
SELECT DISTINCT t.item_number, i.inventory_item_id
FROM texts t LEFT JOIN item_master i ON i.item_number = t.item_number AND i.organization_id = 101
WHERE t.item_number IS NOT NULL
