-- Well-formed, resolved ad-spend upload rows whose (item, customer, date_from) is already stored.
WITH l AS (
    SELECT file_name, line_no, layout, fields, coalesce(len(fields) = CASE layout WHEN 'ad_spend' THEN 6 WHEN 'allowance' THEN 4 WHEN 'led_expense' THEN 2 WHEN 'comp_shop' THEN 4 WHEN 'item_credit' THEN 3 WHEN 'po_price' THEN 4 WHEN 'item_description' THEN 2 WHEN 'item_dimension' THEN 8 END, false) AS width_ok
    FROM (SELECT file_name, line_no, layout, list_transform(regexp_extract_all(',' || line, ', *("(?:[^"]|"")*"[^,]*|"(?:[^"]|"")*$|[^,]*)', 1), lambda r: nullif(CASE WHEN starts_with(r, '"') THEN replace(regexp_extract(r, '^"((?:[^"]|"")*)', 1), '""', '"') || regexp_extract(r, '^"(?:[^"]|"")*"(.*)$', 1) ELSE r END, '')) AS fields
          FROM upload_lines
          WHERE layout IN ('ad_spend') AND line_no <> 1 AND line <> '' AND (contains(file_name, '.') AND lower(regexp_extract(file_name, '\.([^.]*)$', 1)) = 'csv')) s
),
r AS (
    SELECT l.file_name, l.line_no, it.id AS inventory_item_id, cu.id AS cust_account_id, CAST(coalesce(try_strptime(l.fields[5], '%m/%d/%Y'), try_strptime(l.fields[5], '%Y-%m-%d')) AS DATE) AS date_from
    FROM l JOIN (SELECT item_number, min(inventory_item_id) AS id FROM item_master WHERE organization_id = 101 GROUP BY item_number) it ON it.item_number = l.fields[1]
           JOIN (SELECT customer_number, min(customer_id) AS id FROM cust_accounts GROUP BY customer_number) cu ON cu.customer_number = l.fields[2]
    WHERE l.width_ok
)
SELECT * FROM r
WHERE EXISTS (SELECT 1 FROM weekly_ad w WHERE w.inventory_item_id = r.inventory_item_id
              AND w.cust_account_id = r.cust_account_id AND w.date_from = r.date_from)
