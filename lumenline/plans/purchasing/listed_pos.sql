-- POs that are neither quotations nor expense orders and are past entry, newest first (NULL first).
SELECT po_header_id, po_number, creation_date
FROM po_headers
WHERE attribute2 NOT IN ('QUOTAION', 'EXP') AND authorization_status NOT IN ('INCOMPLETE', 'IN PROCESS')
ORDER BY creation_date DESC NULLS FIRST, po_number DESC NULLS FIRST
