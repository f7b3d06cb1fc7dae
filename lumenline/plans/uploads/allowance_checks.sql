-- Allowance upload rows with customer id, rates, status and first failed check; every check aborts the file.
WITH l AS (
    SELECT file_name, line_no, layout, fields, coalesce(len(fields) = CASE layout WHEN 'ad_spend' THEN 6 WHEN 'allowance' THEN 4 WHEN 'led_expense' THEN 2 WHEN 'comp_shop' THEN 4 WHEN 'item_credit' THEN 3 WHEN 'po_price' THEN 4 WHEN 'item_description' THEN 2 WHEN 'item_dimension' THEN 8 END, false) AS width_ok
    FROM (SELECT file_name, line_no, layout, list_transform(regexp_extract_all(',' || line, ', *("(?:[^"]|"")*"[^,]*|"(?:[^"]|"")*$|[^,]*)', 1), lambda r: nullif(CASE WHEN starts_with(r, '"') THEN replace(regexp_extract(r, '^"((?:[^"]|"")*)', 1), '""', '"') || regexp_extract(r, '^"(?:[^"]|"")*"(.*)$', 1) ELSE r END, '')) AS fields
          FROM upload_lines
          WHERE layout IN ('allowance') AND line_no <> 1 AND line <> '' AND (contains(file_name, '.') AND lower(regexp_extract(file_name, '\.([^.]*)$', 1)) = 'csv')) s
),
checked AS (
    SELECT l.*, cu.id AS customer_id,
           CASE WHEN NOT width_ok THEN 'width'
                WHEN cu.id IS NULL THEN 'unknown_customer'
                WHEN (fields[3] IS NOT NULL AND NOT regexp_full_match(fields[3], '[+-]?[0-9]+(\.[0-9]+)?')) OR (fields[4] IS NOT NULL AND NOT regexp_full_match(fields[4], '[+-]?[0-9]+(\.[0-9]+)?')) THEN 'bad_rate' END AS reason
    FROM l LEFT JOIN (SELECT customer_number, min(customer_id) AS id FROM cust_accounts GROUP BY customer_number) cu ON cu.customer_number = l.fields[2]
)
SELECT c.file_name, c.line_no, c.customer_id, CASE WHEN regexp_full_match(c.fields[3], '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(c.fields[3] AS DECIMAL(9,6)) END AS allowance, CASE WHEN regexp_full_match(c.fields[4], '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(c.fields[4] AS DECIMAL(9,6)) END AS commission,
       CASE WHEN c.reason IS NOT NULL THEN 'rejected' WHEN EXISTS (SELECT 1 FROM checked c2 WHERE c2.file_name = c.file_name AND c2.reason IN ('width', 'unknown_customer', 'bad_rate')) THEN 'aborted' ELSE 'accepted' END AS status,
       c.reason
FROM checked c
