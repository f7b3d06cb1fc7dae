-- Staged PO price changes checked against PO, vendor site and open lines, with the lines each valid row updates.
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
),
staged AS (SELECT * FROM (SELECT c.file_name, c.line_no, c.fields[1] AS po_number, c.fields[2] AS vendor_site, c.fields[3] AS item_number, CASE WHEN regexp_full_match(c.fields[4], '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(c.fields[4] AS DECIMAL(18,4)) END AS factory_cost,
       CASE WHEN c.reason IS NOT NULL THEN 'rejected' WHEN EXISTS (SELECT 1 FROM checked c2 WHERE c2.file_name = c.file_name AND c2.reason IN ('width', 'bad_cost')) THEN 'aborted' ELSE 'accepted' END AS status,
       c.reason
FROM checked c) s WHERE status = 'accepted'),
open_lines AS (
    SELECT h.po_number, h.vendor_site_code, i.item_number, count(*) AS n
    FROM po_lines pl
    JOIN po_headers h ON h.po_header_id = pl.po_header_id
    JOIN (SELECT DISTINCT inventory_item_id, item_number FROM item_master WHERE organization_id = 101) i
      ON i.inventory_item_id = pl.item_id
    WHERE coalesce(pl.cancel_flag, '') <> 'Y' AND (pl.closed_code IS NULL OR pl.closed_code = 'OPEN')
    GROUP BY ALL
),
msg AS (
    SELECT s.file_name, s.line_no, o.n,
           CASE WHEN NOT EXISTS (SELECT 1 FROM po_headers h WHERE h.po_number = s.po_number) THEN 'PO not found'
                WHEN NOT EXISTS (SELECT 1 FROM po_headers h WHERE h.po_number = s.po_number
                                 AND h.vendor_site_code = s.vendor_site) THEN 'Invalid vendor site'
                WHEN o.n IS NULL THEN 'Item not on an open line'
                WHEN s.factory_cost <= 0 THEN 'Cost must be greater than zero' END AS error_message
    FROM staged s LEFT JOIN open_lines o
      ON o.po_number = s.po_number AND o.vendor_site_code = s.vendor_site AND o.item_number = s.item_number
)
SELECT file_name, line_no, CASE WHEN error_message IS NULL THEN 'S' ELSE 'E' END AS status, error_message,
       CAST(CASE WHEN error_message IS NULL THEN n ELSE 0 END AS BIGINT) AS lines_updated
FROM msg
