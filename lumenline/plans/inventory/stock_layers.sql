-- Stock on hand per item, spread over its receipts from the newest to the oldest; the rest has no receipt.
WITH stock AS (
    SELECT inventory_item_id, sum(coalesce(quantity, 0)) AS stock
    FROM stock_balances WHERE balance_type = 'ONHAND'
    GROUP BY ALL HAVING sum(coalesce(quantity, 0)) > 0
),
receipts AS (
    SELECT s.inventory_item_id, s.stock, l.po_line_id, l.unit_price, h.currency_code, l.quantity_received AS received,
           sum(l.quantity_received) OVER (PARTITION BY l.item_id ORDER BY h.creation_date DESC NULLS LAST, l.po_line_id DESC
                                          ROWS UNBOUNDED PRECEDING) AS so_far
    FROM stock s JOIN po_lines l ON l.item_id = s.inventory_item_id AND l.quantity_received > 0
    LEFT JOIN po_headers h USING (po_header_id)
),
layers AS (
    SELECT inventory_item_id, po_line_id, least(received, stock - (so_far - received)) AS qty, unit_price, currency_code
    FROM receipts WHERE so_far - received < stock
    UNION ALL
    SELECT s.inventory_item_id, NULL, s.stock - coalesce(max(r.so_far), 0), NULL, NULL
    FROM stock s LEFT JOIN receipts r USING (inventory_item_id)
    GROUP BY s.inventory_item_id, s.stock HAVING s.stock > coalesce(max(r.so_far), 0)
)
SELECT inventory_item_id, po_line_id, CAST(qty AS DECIMAL(28,4)) AS layer_qty, unit_price, currency_code,
       CAST(CAST(qty AS DECIMAL(18,4)) * unit_price AS DECIMAL(38,8)) AS layer_value
FROM layers
