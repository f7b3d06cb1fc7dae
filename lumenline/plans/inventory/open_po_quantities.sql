-- Per item, quantity still to be received on open lines of approved purchase orders.
SELECT l.item_id,
       CAST(sum(greatest(coalesce(l.quantity, 0) - coalesce(l.quantity_received, 0), 0)) AS DECIMAL(28,4)) AS open_po_qty
FROM po_lines l JOIN po_headers h ON h.po_header_id = l.po_header_id
WHERE h.authorization_status = 'APPROVED' AND l.item_id IS NOT NULL
  AND coalesce(l.cancel_flag, '') <> 'Y' AND (l.closed_code IS NULL OR l.closed_code = 'OPEN')
GROUP BY l.item_id
