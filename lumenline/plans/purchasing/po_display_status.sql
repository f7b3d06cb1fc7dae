-- Display status of each purchase order: authorization status in title case, then Closed, Cancelled and On Hold flags.
SELECT h.po_header_id,
       array_to_string(list_transform(string_split(lower(coalesce(h.authorization_status, 'INCOMPLETE')), ' '), lambda w: upper(w[1:1]) || w[2:]), ' ')
       || CASE WHEN h.closed_code IN ('CLOSED', 'FINALLY CLOSED') THEN ', Closed' ELSE '' END
       || CASE WHEN h.cancel_flag = 'Y' THEN ', Cancelled' ELSE '' END
       || CASE WHEN h.user_hold_flag = 'Y' THEN ', On Hold' ELSE '' END AS po_status
FROM po_headers h
