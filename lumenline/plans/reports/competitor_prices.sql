-- Warehouse items with our retail price and each competitor's brand and price from the latest upload, by number.
WITH latest_comp_shop_checks AS (
    SELECT inventory_item_id, our_retail, brand, price FROM (WITH l AS (
    SELECT file_name, line_no, layout, fields, coalesce(len(fields) = CASE layout WHEN 'ad_spend' THEN 6 WHEN 'allowance' THEN 4 WHEN 'led_expense' THEN 2 WHEN 'comp_shop' THEN 4 WHEN 'item_credit' THEN 3 WHEN 'po_price' THEN 4 WHEN 'item_description' THEN 2 WHEN 'item_dimension' THEN 8 END, false) AS width_ok
    FROM (SELECT file_name, line_no, layout, list_transform(regexp_extract_all(',' || line, ', *("(?:[^"]|"")*"[^,]*|"(?:[^"]|"")*$|[^,]*)', 1), lambda r: nullif(CASE WHEN starts_with(r, '"') THEN replace(regexp_extract(r, '^"((?:[^"]|"")*)', 1), '""', '"') || regexp_extract(r, '^"(?:[^"]|"")*"(.*)$', 1) ELSE r END, '')) AS fields
          FROM upload_lines
          WHERE layout IN ('comp_shop') AND line_no <> 1 AND line <> '' AND (contains(file_name, '.') AND lower(regexp_extract(file_name, '\.([^.]*)$', 1)) = 'csv')) s
),
checked AS (
    SELECT l.*, it.id AS inventory_item_id,
           CASE WHEN NOT width_ok THEN 'width'
                WHEN it.id IS NULL THEN 'unknown_item'
                WHEN (fields[2] IS NOT NULL AND NOT regexp_full_match(fields[2], '[+-]?[0-9]+(\.[0-9]+)?')) OR (fields[4] IS NOT NULL AND NOT regexp_full_match(fields[4], '[+-]?[0-9]+(\.[0-9]+)?')) THEN 'bad_price' END AS reason
    FROM l LEFT JOIN (SELECT item_number, min(inventory_item_id) AS id FROM item_master WHERE organization_id = 101 GROUP BY item_number) it ON it.item_number = l.fields[1]
)
SELECT c.file_name, c.line_no, c.inventory_item_id, coalesce(CASE WHEN regexp_full_match(c.fields[2], '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(c.fields[2] AS DECIMAL(18,4)) END, CAST(0 AS DECIMAL(18,4))) AS our_retail, c.fields[3] AS brand, coalesce(CASE WHEN regexp_full_match(c.fields[4], '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(c.fields[4] AS DECIMAL(18,4)) END, CAST(0 AS DECIMAL(18,4))) AS price,
       CASE WHEN c.reason IS NOT NULL THEN 'rejected' WHEN EXISTS (SELECT 1 FROM checked c2 WHERE c2.file_name = c.file_name AND c2.reason IN ('bad_price')) THEN 'aborted' ELSE 'accepted' END AS status,
       c.reason
FROM checked c) x
    WHERE status = 'accepted'
      AND file_name = (SELECT max(file_name) FROM (WITH l AS (
    SELECT file_name, line_no, layout, fields, coalesce(len(fields) = CASE layout WHEN 'ad_spend' THEN 6 WHEN 'allowance' THEN 4 WHEN 'led_expense' THEN 2 WHEN 'comp_shop' THEN 4 WHEN 'item_credit' THEN 3 WHEN 'po_price' THEN 4 WHEN 'item_description' THEN 2 WHEN 'item_dimension' THEN 8 END, false) AS width_ok
    FROM (SELECT file_name, line_no, layout, list_transform(regexp_extract_all(',' || line, ', *("(?:[^"]|"")*"[^,]*|"(?:[^"]|"")*$|[^,]*)', 1), lambda r: nullif(CASE WHEN starts_with(r, '"') THEN replace(regexp_extract(r, '^"((?:[^"]|"")*)', 1), '""', '"') || regexp_extract(r, '^"(?:[^"]|"")*"(.*)$', 1) ELSE r END, '')) AS fields
          FROM upload_lines
          WHERE layout IN ('comp_shop') AND line_no <> 1 AND line <> '' AND (contains(file_name, '.') AND lower(regexp_extract(file_name, '\.([^.]*)$', 1)) = 'csv')) s
),
checked AS (
    SELECT l.*, it.id AS inventory_item_id,
           CASE WHEN NOT width_ok THEN 'width'
                WHEN it.id IS NULL THEN 'unknown_item'
                WHEN (fields[2] IS NOT NULL AND NOT regexp_full_match(fields[2], '[+-]?[0-9]+(\.[0-9]+)?')) OR (fields[4] IS NOT NULL AND NOT regexp_full_match(fields[4], '[+-]?[0-9]+(\.[0-9]+)?')) THEN 'bad_price' END AS reason
    FROM l LEFT JOIN (SELECT item_number, min(inventory_item_id) AS id FROM item_master WHERE organization_id = 101 GROUP BY item_number) it ON it.item_number = l.fields[1]
)
SELECT c.file_name, c.line_no, c.inventory_item_id, coalesce(CASE WHEN regexp_full_match(c.fields[2], '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(c.fields[2] AS DECIMAL(18,4)) END, CAST(0 AS DECIMAL(18,4))) AS our_retail, c.fields[3] AS brand, coalesce(CASE WHEN regexp_full_match(c.fields[4], '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(c.fields[4] AS DECIMAL(18,4)) END, CAST(0 AS DECIMAL(18,4))) AS price,
       CASE WHEN c.reason IS NOT NULL THEN 'rejected' WHEN EXISTS (SELECT 1 FROM checked c2 WHERE c2.file_name = c.file_name AND c2.reason IN ('bad_price')) THEN 'aborted' ELSE 'accepted' END AS status,
       c.reason
FROM checked c) y WHERE status = 'accepted')
)
SELECT i.inventory_item_id, i.item_number, c.our_retail, c.brand, c.price
FROM item_master i JOIN latest_comp_shop_checks c ON c.inventory_item_id = i.inventory_item_id
WHERE i.organization_id = 103
ORDER BY i.item_number
