-- Every uploaded rate text with its value; a percentage is divided by 100.
WITH l AS (
    SELECT file_name, line_no, layout, fields, coalesce(len(fields) = CASE layout WHEN 'ad_spend' THEN 6 WHEN 'allowance' THEN 4 WHEN 'led_expense' THEN 2 WHEN 'comp_shop' THEN 4 WHEN 'item_credit' THEN 3 WHEN 'po_price' THEN 4 WHEN 'item_description' THEN 2 WHEN 'item_dimension' THEN 8 END, false) AS width_ok
    FROM (SELECT file_name, line_no, layout, list_transform(regexp_extract_all(',' || line, ', *("(?:[^"]|"")*"[^,]*|"(?:[^"]|"")*$|[^,]*)', 1), lambda r: nullif(CASE WHEN starts_with(r, '"') THEN replace(regexp_extract(r, '^"((?:[^"]|"")*)', 1), '""', '"') || regexp_extract(r, '^"(?:[^"]|"")*"(.*)$', 1) ELSE r END, '')) AS fields
          FROM upload_lines
          WHERE layout IN ('allowance', 'led_expense') AND line_no <> 1 AND line <> '' AND (contains(file_name, '.') AND lower(regexp_extract(file_name, '\.([^.]*)$', 1)) = 'csv')) s
),
texts AS (
    SELECT DISTINCT t AS rate_text FROM (
        SELECT unnest(CASE WHEN layout = 'allowance' THEN [fields[3], fields[4]] ELSE [fields[2]] END) AS t FROM l) s
    WHERE t IS NOT NULL
)
SELECT rate_text,
       CAST(CASE WHEN contains(rate_text, '%')
                 THEN CASE WHEN regexp_full_match(trim(replace(rate_text, '%', '')), '[+-]?[0-9]+(\.[0-9]+)?')
                           THEN CAST(trim(replace(rate_text, '%', '')) AS DECIMAL(36,4)) / 100 END
                 ELSE CASE WHEN regexp_full_match(trim(rate_text), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(rate_text) AS DECIMAL(38,6)) END
            END AS DECIMAL(18,6)) AS value
FROM texts
