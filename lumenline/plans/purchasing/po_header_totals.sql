-- Per PO with lines, the sum of unit price x quantity with supplier, site, type and display status.
SELECT h.po_header_id, h.po_number, h.vendor_name, h.vendor_site_code, h.type_lookup_code,
       array_to_string(list_transform(string_split(lower(coalesce(h.authorization_status, 'INCOMPLETE')), ' '), lambda w: upper(w[1:1]) || w[2:]), ' ')
       || CASE WHEN h.closed_code IN ('CLOSED', 'FINALLY CLOSED') THEN ', Closed' ELSE '' END
       || CASE WHEN h.cancel_flag = 'Y' THEN ', Cancelled' ELSE '' END
       || CASE WHEN h.user_hold_flag = 'Y' THEN ', On Hold' ELSE '' END AS po_status,
       h.currency_code, h.creation_date, t.total_amount
FROM po_headers h
JOIN (SELECT po_header_id,
             CAST(sum(CAST(unit_price AS DECIMAL(38,8)) * CAST(quantity AS DECIMAL(38,8))) AS DECIMAL(38,8)) AS total_amount
      FROM po_lines GROUP BY po_header_id) t ON t.po_header_id = h.po_header_id
