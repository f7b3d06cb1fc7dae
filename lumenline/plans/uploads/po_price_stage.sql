-- PO price change upload rows as staged: text keys, numeric cost, status and first failed check; both checks abort.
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
