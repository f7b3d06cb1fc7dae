-- Item rows of every organization after applying accepted dimension uploads in file and line order; a blank cell keeps the old value.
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
),
latest AS (
    SELECT item_number,
           arg_max(mp_uom, (file_name, line_no)) FILTER (WHERE mp_uom IS NOT NULL) AS new_mp_uom,
           arg_max(unit_weight, (file_name, line_no)) FILTER (WHERE unit_weight IS NOT NULL) AS new_unit_weight,
           arg_max(unit_volume, (file_name, line_no)) FILTER (WHERE unit_volume IS NOT NULL) AS new_unit_volume,
           arg_max(unit_length, (file_name, line_no)) FILTER (WHERE unit_length IS NOT NULL) AS new_unit_length,
           arg_max(unit_height, (file_name, line_no)) FILTER (WHERE unit_height IS NOT NULL) AS new_unit_height,
           arg_max(unit_width, (file_name, line_no)) FILTER (WHERE unit_width IS NOT NULL) AS new_unit_width,
           arg_max(box_label, (file_name, line_no)) FILTER (WHERE box_label IS NOT NULL) AS new_box_label
    FROM checked WHERE reason IS NULL GROUP BY item_number
)
SELECT i.inventory_item_id, i.organization_id, i.item_number,
       coalesce(x.new_mp_uom, i.mp_uom) AS mp_uom, coalesce(x.new_unit_weight, i.unit_weight) AS unit_weight, coalesce(x.new_unit_volume, i.unit_volume) AS unit_volume, coalesce(x.new_unit_length, i.unit_length) AS unit_length, coalesce(x.new_unit_height, i.unit_height) AS unit_height, coalesce(x.new_unit_width, i.unit_width) AS unit_width, coalesce(x.new_box_label, i.box_label) AS box_label
FROM item_master i JOIN latest x ON x.item_number = i.item_number
