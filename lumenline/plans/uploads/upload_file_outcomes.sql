-- Per uploaded file: admitted or not, the outcome of its layout's load, and its accepted and rejected rows.
WITH per_row AS (
    SELECT file_name, status, coalesce(reason IN ('width', 'unknown_item', 'unknown_customer', 'conflict', 'bad_amount'), false) AS aborting FROM (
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
    ) x_ad_spend_checks
    UNION ALL
    SELECT file_name, status, coalesce(reason IN ('width', 'unknown_customer', 'bad_rate'), false) AS aborting FROM (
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
    ) x_allowance_checks
    UNION ALL
    SELECT file_name, status, coalesce(reason IN ('bad_rate'), false) AS aborting FROM (
WITH l AS (
    SELECT file_name, line_no, layout, fields, coalesce(len(fields) = CASE layout WHEN 'ad_spend' THEN 6 WHEN 'allowance' THEN 4 WHEN 'led_expense' THEN 2 WHEN 'comp_shop' THEN 4 WHEN 'item_credit' THEN 3 WHEN 'po_price' THEN 4 WHEN 'item_description' THEN 2 WHEN 'item_dimension' THEN 8 END, false) AS width_ok
    FROM (SELECT file_name, line_no, layout, list_transform(regexp_extract_all(',' || line, ', *("(?:[^"]|"")*"[^,]*|"(?:[^"]|"")*$|[^,]*)', 1), lambda r: nullif(CASE WHEN starts_with(r, '"') THEN replace(regexp_extract(r, '^"((?:[^"]|"")*)', 1), '""', '"') || regexp_extract(r, '^"(?:[^"]|"")*"(.*)$', 1) ELSE r END, '')) AS fields
          FROM upload_lines
          WHERE layout IN ('led_expense') AND line_no <> 1 AND line <> '' AND (contains(file_name, '.') AND lower(regexp_extract(file_name, '\.([^.]*)$', 1)) = 'csv')) s
),
checked AS (
    SELECT l.*, it.id AS inventory_item_id,
           CASE WHEN NOT width_ok THEN 'width'
                WHEN it.id IS NULL THEN 'unknown_item'
                WHEN (fields[2] IS NOT NULL AND NOT regexp_full_match(fields[2], '[+-]?[0-9]+(\.[0-9]+)?')) THEN 'bad_rate' END AS reason
    FROM l LEFT JOIN (SELECT item_number, min(inventory_item_id) AS id FROM item_master WHERE organization_id = 101 GROUP BY item_number) it ON it.item_number = l.fields[1]
)
SELECT c.file_name, c.line_no, c.inventory_item_id, CASE WHEN regexp_full_match(c.fields[2], '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(c.fields[2] AS DECIMAL(9,6)) END AS led_expense,
       CASE WHEN c.reason IS NOT NULL THEN 'rejected' WHEN EXISTS (SELECT 1 FROM checked c2 WHERE c2.file_name = c.file_name AND c2.reason IN ('bad_rate')) THEN 'aborted' ELSE 'accepted' END AS status,
       c.reason
FROM checked c
    ) x_led_expense_checks
    UNION ALL
    SELECT file_name, status, coalesce(reason IN ('bad_price'), false) AS aborting FROM (
WITH l AS (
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
FROM checked c
    ) x_comp_shop_checks
    UNION ALL
    SELECT file_name, status, coalesce(reason IN ('width', 'unknown_item', 'unknown_customer', 'bad_amount'), false) AS aborting FROM (
WITH l AS (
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
FROM checked c
    ) x_item_credit_checks
    UNION ALL
    SELECT file_name, status, coalesce(reason IN ('width', 'bad_cost'), false) AS aborting FROM (
WITH l AS (
    SELECT file_name, line_no, layout, fields, coalesce(len(fields) = CASE layout WHEN 'ad_spend' THEN 6 WHEN 'allowance' THEN 4 WHEN 'led_expense' THEN 2 WHEN 'comp_shop' THEN 4 WHEN 'item_credit' THEN 3 WHEN 'po_price' THEN 4 WHEN 'item_description' THEN 2 WHEN 'item_dimension' THEN 8 END, false) AS width_ok
    FROM (SELECT file_name, line_no, layout, list_transform(regexp_extract_all(',' || line, ', *("(?:[^"]|"")*"[^,]*|"(?:[^"]|"")*$|[^,]*)', 1), lambda r: nullif(CASE WHEN starts_with(r, '"') THEN replace(regexp_extract(r, '^"((?:[^"]|"")*)', 1), '""', '"') || regexp_extract(r, '^"(?:[^"]|"")*"(.*)$', 1) ELSE r END, '')) AS fields
          FROM upload_lines
          WHERE layout IN ('po_price') AND line_no <> 1 AND line <> '' AND (contains(file_name, '.') AND lower(regexp_extract(file_name, '\.([^.]*)$', 1)) = 'csv')) s
),
checked AS (
    SELECT l.*, CASE WHEN NOT width_ok THEN 'width'
                     WHEN (fields[4] IS NULL OR NOT regexp_full_match(fields[4], '[+-]?[0-9]+(\.[0-9]+)?')) THEN 'bad_cost' END AS reason
    FROM l
)
SELECT c.file_name, c.line_no, c.fields[1] AS po_number, c.fields[2] AS vendor_site, c.fields[3] AS item_number, CASE WHEN regexp_full_match(c.fields[4], '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(c.fields[4] AS DECIMAL(18,4)) END AS factory_cost,
       CASE WHEN c.reason IS NOT NULL THEN 'rejected' WHEN EXISTS (SELECT 1 FROM checked c2 WHERE c2.file_name = c.file_name AND c2.reason IN ('width', 'bad_cost')) THEN 'aborted' ELSE 'accepted' END AS status,
       c.reason
FROM checked c
    ) x_po_price_stage
    UNION ALL
    SELECT file_name, status, coalesce(false, false) AS aborting FROM (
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
    ) x_item_description_updates
    UNION ALL
    SELECT file_name, status, false AS aborting FROM (
WITH l AS (
    SELECT file_name, line_no, layout, fields, coalesce(len(fields) = CASE layout WHEN 'ad_spend' THEN 6 WHEN 'allowance' THEN 4 WHEN 'led_expense' THEN 2 WHEN 'comp_shop' THEN 4 WHEN 'item_credit' THEN 3 WHEN 'po_price' THEN 4 WHEN 'item_description' THEN 2 WHEN 'item_dimension' THEN 8 END, false) AS width_ok
    FROM (SELECT file_name, line_no, layout, list_transform(list_transform(regexp_extract_all(',' || line, ', *("(?:[^"]|"")*"[^,]*|"(?:[^"]|"")*$|[^,]*)', 1), lambda r: nullif(CASE WHEN starts_with(r, '"') THEN replace(regexp_extract(r, '^"((?:[^"]|"")*)', 1), '""', '"') || regexp_extract(r, '^"(?:[^"]|"")*"(.*)$', 1) ELSE r END, '')), lambda x: CASE WHEN x IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE x END) AS fields
          FROM upload_lines
          WHERE layout IN ('item_dimension') AND line_no <> 1 AND line <> '' AND (contains(file_name, '.') AND lower(regexp_extract(file_name, '\.([^.]*)$', 1)) = 'csv')) s
),
checked AS (
    SELECT l.*, l.fields[1] AS item_number, fields[2] AS mp_uom, CASE WHEN regexp_full_match(fields[3], '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(fields[3] AS DECIMAL(18,4)) END AS unit_weight, CASE WHEN regexp_full_match(fields[4], '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(fields[4] AS DECIMAL(18,4)) END AS unit_volume, CASE WHEN regexp_full_match(fields[5], '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(fields[5] AS DECIMAL(18,4)) END AS unit_length, CASE WHEN regexp_full_match(fields[6], '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(fields[6] AS DECIMAL(18,4)) END AS unit_height, CASE WHEN regexp_full_match(fields[7], '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(fields[7] AS DECIMAL(18,4)) END AS unit_width, fields[8] AS box_label,
           CASE WHEN NOT width_ok THEN 'width'
                WHEN NOT EXISTS (SELECT 1 FROM item_master i WHERE i.item_number = l.fields[1]) THEN 'unknown_item'
                WHEN (fields[3] IS NOT NULL AND NOT regexp_full_match(fields[3], '[+-]?[0-9]+(\.[0-9]+)?')) OR (fields[4] IS NOT NULL AND NOT regexp_full_match(fields[4], '[+-]?[0-9]+(\.[0-9]+)?')) OR (fields[5] IS NOT NULL AND NOT regexp_full_match(fields[5], '[+-]?[0-9]+(\.[0-9]+)?')) OR (fields[6] IS NOT NULL AND NOT regexp_full_match(fields[6], '[+-]?[0-9]+(\.[0-9]+)?')) OR (fields[7] IS NOT NULL AND NOT regexp_full_match(fields[7], '[+-]?[0-9]+(\.[0-9]+)?')) THEN 'bad_number' END AS reason
    FROM l
)
SELECT file_name, line_no, CASE WHEN reason IS NULL THEN 'accepted' ELSE 'rejected' END AS status, reason FROM checked
    ) x_dims
),
per_file AS (
    SELECT file_name, count(*) FILTER (WHERE status = 'accepted') AS accepted,
           count(*) FILTER (WHERE status <> 'accepted') AS rejected, bool_or(aborting) AS aborted
    FROM per_row GROUP BY file_name
),
files AS (
SELECT file_name, max(layout) AS layout, (contains(file_name, '.') AND lower(regexp_extract(file_name, '\.([^.]*)$', 1)) = 'csv') AS admitted,
       count(*) AS lines, count(CASE WHEN line_no <> 1 AND line <> '' THEN 1 END) AS data_lines
FROM upload_lines GROUP BY file_name
)
SELECT f.file_name, f.layout,
       CASE WHEN NOT f.admitted THEN 'not_admitted' WHEN f.data_lines = 0 THEN 'empty'
            WHEN coalesce(p.aborted, false) THEN 'aborted' ELSE 'loaded' END AS outcome,
       CAST(CASE WHEN f.admitted THEN coalesce(p.accepted, 0) ELSE 0 END AS BIGINT) AS accepted,
       CAST(CASE WHEN f.admitted THEN coalesce(p.rejected, 0) ELSE 0 END AS BIGINT) AS rejected
FROM files f LEFT JOIN per_file p ON p.file_name = f.file_name
