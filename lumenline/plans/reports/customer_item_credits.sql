-- Credit amounts per customer and master item, with names, from the table the latest credit upload leaves.
WITH latest_item_credit_checks AS (
    SELECT customer_id, inventory_item_id, cm FROM (WITH l AS (
    SELECT file_name, line_no, layout, fields, coalesce(len(fields) = CASE layout WHEN 'ad_spend' THEN 6 WHEN 'allowance' THEN 4 WHEN 'led_expense' THEN 2 WHEN 'comp_shop' THEN 4 WHEN 'item_credit' THEN 3 WHEN 'po_price' THEN 4 WHEN 'item_description' THEN 2 WHEN 'item_dimension' THEN 8 END, false) AS width_ok
    FROM (SELECT file_name, line_no, layout, list_transform(regexp_extract_all(',' || line, ', *("(?:[^"]|"")*"[^,]*|"(?:[^"]|"")*$|[^,]*)', 1), lambda r: nullif(CASE WHEN starts_with(r, '"') THEN replace(regexp_extract(r, '^"((?:[^"]|"")*)', 1), '""', '"') || regexp_extract(r, '^"(?:[^"]|"")*"(.*)$', 1) ELSE r END, '')) AS fields
          FROM upload_lines
          WHERE layout IN ('item_credit') AND line_no <> 1 AND line <> '' AND (contains(file_name, '.') AND lower(regexp_extract(file_name, '\.([^.]*)$', 1)) = 'csv')) s
),
checked AS (
    SELECT l.*, it.id AS inventory_item_id, cu.id AS customer_id,
           CASE WHEN NOT width_ok THEN 'width'
                WHEN it.id IS NULL THEN 'unknown_item'
                WHEN cu.id IS NULL THEN 'unknown_customer'
                WHEN (fields[3] IS NULL OR NOT regexp_full_match(fields[3], '[+-]?[0-9]+(\.[0-9]+)?')) THEN 'bad_amount' END AS reason
    FROM l LEFT JOIN (SELECT item_number, min(inventory_item_id) AS id FROM item_master WHERE organization_id = 101 GROUP BY item_number) it ON it.item_number = l.fields[2]
           LEFT JOIN (SELECT customer_number, min(customer_id) AS id FROM cust_accounts GROUP BY customer_number) cu ON cu.customer_number = l.fields[1]
)
SELECT c.file_name, c.line_no, c.customer_id, c.inventory_item_id, CASE WHEN regexp_full_match(c.fields[3], '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(c.fields[3] AS DECIMAL(18,4)) END AS cm,
       CASE WHEN c.reason IS NOT NULL THEN 'rejected' WHEN EXISTS (SELECT 1 FROM checked c2 WHERE c2.file_name = c.file_name AND c2.reason IN ('width', 'unknown_item', 'unknown_customer', 'bad_amount')) THEN 'aborted' ELSE 'accepted' END AS status,
       c.reason
FROM checked c) x
    WHERE status = 'accepted'
      AND file_name = (SELECT max(file_name) FROM (WITH l AS (
    SELECT file_name, line_no, layout, fields, coalesce(len(fields) = CASE layout WHEN 'ad_spend' THEN 6 WHEN 'allowance' THEN 4 WHEN 'led_expense' THEN 2 WHEN 'comp_shop' THEN 4 WHEN 'item_credit' THEN 3 WHEN 'po_price' THEN 4 WHEN 'item_description' THEN 2 WHEN 'item_dimension' THEN 8 END, false) AS width_ok
    FROM (SELECT file_name, line_no, layout, list_transform(regexp_extract_all(',' || line, ', *("(?:[^"]|"")*"[^,]*|"(?:[^"]|"")*$|[^,]*)', 1), lambda r: nullif(CASE WHEN starts_with(r, '"') THEN replace(regexp_extract(r, '^"((?:[^"]|"")*)', 1), '""', '"') || regexp_extract(r, '^"(?:[^"]|"")*"(.*)$', 1) ELSE r END, '')) AS fields
          FROM upload_lines
          WHERE layout IN ('item_credit') AND line_no <> 1 AND line <> '' AND (contains(file_name, '.') AND lower(regexp_extract(file_name, '\.([^.]*)$', 1)) = 'csv')) s
),
checked AS (
    SELECT l.*, it.id AS inventory_item_id, cu.id AS customer_id,
           CASE WHEN NOT width_ok THEN 'width'
                WHEN it.id IS NULL THEN 'unknown_item'
                WHEN cu.id IS NULL THEN 'unknown_customer'
                WHEN (fields[3] IS NULL OR NOT regexp_full_match(fields[3], '[+-]?[0-9]+(\.[0-9]+)?')) THEN 'bad_amount' END AS reason
    FROM l LEFT JOIN (SELECT item_number, min(inventory_item_id) AS id FROM item_master WHERE organization_id = 101 GROUP BY item_number) it ON it.item_number = l.fields[2]
           LEFT JOIN (SELECT customer_number, min(customer_id) AS id FROM cust_accounts GROUP BY customer_number) cu ON cu.customer_number = l.fields[1]
)
SELECT c.file_name, c.line_no, c.customer_id, c.inventory_item_id, CASE WHEN regexp_full_match(c.fields[3], '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(c.fields[3] AS DECIMAL(18,4)) END AS cm,
       CASE WHEN c.reason IS NOT NULL THEN 'rejected' WHEN EXISTS (SELECT 1 FROM checked c2 WHERE c2.file_name = c.file_name AND c2.reason IN ('width', 'unknown_item', 'unknown_customer', 'bad_amount')) THEN 'aborted' ELSE 'accepted' END AS status,
       c.reason
FROM checked c) y WHERE status = 'accepted')
)
SELECT c.customer_number, c.customer_name, i.item_number, i.description, k.cm
FROM latest_item_credit_checks k
JOIN cust_accounts c ON c.customer_id = k.customer_id
JOIN item_master i ON i.inventory_item_id = k.inventory_item_id AND i.organization_id = 101
