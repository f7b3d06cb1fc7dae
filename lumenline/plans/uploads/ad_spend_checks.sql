-- Ad-spend upload rows with resolved ids, parsed values, status and first failed check; every check aborts the file.
WITH l AS (
    SELECT file_name, line_no, layout, fields, coalesce(len(fields) = CASE layout WHEN 'ad_spend' THEN 6 WHEN 'allowance' THEN 4 WHEN 'led_expense' THEN 2 WHEN 'comp_shop' THEN 4 WHEN 'item_credit' THEN 3 WHEN 'po_price' THEN 4 WHEN 'item_description' THEN 2 WHEN 'item_dimension' THEN 8 END, false) AS width_ok
    FROM (SELECT file_name, line_no, layout, list_transform(regexp_extract_all(',' || line, ', *("(?:[^"]|"")*"[^,]*|"(?:[^"]|"")*$|[^,]*)', 1), lambda r: nullif(CASE WHEN starts_with(r, '"') THEN replace(regexp_extract(r, '^"((?:[^"]|"")*)', 1), '""', '"') || regexp_extract(r, '^"(?:[^"]|"")*"(.*)$', 1) ELSE r END, '')) AS fields
          FROM upload_lines
          WHERE layout IN ('ad_spend') AND line_no <> 1 AND line <> '' AND (contains(file_name, '.') AND lower(regexp_extract(file_name, '\.([^.]*)$', 1)) = 'csv')) s
),
r AS (
    SELECT l.*, it.id AS inventory_item_id, cu.id AS cust_account_id,
           CASE WHEN regexp_full_match(fields[4], '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(fields[4] AS DECIMAL(18,4)) END AS weekly_ad_amount,
           CAST(coalesce(try_strptime(fields[5], '%m/%d/%Y'), try_strptime(fields[5], '%Y-%m-%d')) AS DATE) AS date_from, CAST(coalesce(try_strptime(fields[6], '%m/%d/%Y'), try_strptime(fields[6], '%Y-%m-%d')) AS DATE) AS date_to
    FROM l LEFT JOIN (SELECT item_number, min(inventory_item_id) AS id FROM item_master WHERE organization_id = 101 GROUP BY item_number) it ON it.item_number = l.fields[1]
           LEFT JOIN (SELECT customer_number, min(customer_id) AS id FROM cust_accounts GROUP BY customer_number) cu ON cu.customer_number = l.fields[2]
),
checked AS (
    SELECT r.*, CASE WHEN NOT width_ok THEN 'width'
                     WHEN inventory_item_id IS NULL THEN 'unknown_item'
                     WHEN cust_account_id IS NULL THEN 'unknown_customer'
                     WHEN EXISTS (SELECT 1 FROM weekly_ad w WHERE w.inventory_item_id = r.inventory_item_id
                                  AND w.cust_account_id = r.cust_account_id AND w.date_from = r.date_from) THEN 'conflict'
                     WHEN (fields[4] IS NULL OR NOT regexp_full_match(fields[4], '[+-]?[0-9]+(\.[0-9]+)?')) THEN 'bad_amount' END AS reason
    FROM r
)
SELECT c.file_name, c.line_no, c.inventory_item_id, c.cust_account_id, c.weekly_ad_amount, c.date_from, c.date_to,
       CASE WHEN c.reason IS NOT NULL THEN 'rejected' WHEN EXISTS (SELECT 1 FROM checked c2 WHERE c2.file_name = c.file_name AND c2.reason IN ('width', 'unknown_item', 'unknown_customer', 'conflict', 'bad_amount')) THEN 'aborted' ELSE 'accepted' END AS status,
       c.reason
FROM checked c
