-- Every customer number text used in uploads with each matching customer id.
WITH l AS (
    SELECT file_name, line_no, layout, fields, coalesce(len(fields) = CASE layout WHEN 'ad_spend' THEN 6 WHEN 'allowance' THEN 4 WHEN 'led_expense' THEN 2 WHEN 'comp_shop' THEN 4 WHEN 'item_credit' THEN 3 WHEN 'po_price' THEN 4 WHEN 'item_description' THEN 2 WHEN 'item_dimension' THEN 8 END, false) AS width_ok
    FROM (SELECT file_name, line_no, layout, list_transform(regexp_extract_all(',' || line, ', *("(?:[^"]|"")*"[^,]*|"(?:[^"]|"")*$|[^,]*)', 1), lambda r: nullif(CASE WHEN starts_with(r, '"') THEN replace(regexp_extract(r, '^"((?:[^"]|"")*)', 1), '""', '"') || regexp_extract(r, '^"(?:[^"]|"")*"(.*)$', 1) ELSE r END, '')) AS fields
          FROM upload_lines
          WHERE layout IN ('ad_spend', 'allowance', 'item_credit') AND line_no <> 1 AND line <> '' AND (contains(file_name, '.') AND lower(regexp_extract(file_name, '\.([^.]*)$', 1)) = 'csv')) s
),
texts AS (SELECT DISTINCT CASE WHEN layout = 'item_credit' THEN fields[1] ELSE fields[2] END AS customer_number FROM l)
SELECT DISTINCT t.customer_number, c.customer_id
FROM texts t LEFT JOIN cust_accounts c ON c.customer_number = t.customer_number
WHERE t.customer_number IS NOT NULL
