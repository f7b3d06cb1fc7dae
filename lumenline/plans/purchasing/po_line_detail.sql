-- Every PO line with master item number, the description to show, unit, price, quantity and amount (NULL as 0).
SELECT l.po_line_id, l.po_header_id, l.line_num, i.item_number,
       CASE WHEN l.item_id IS NULL OR i.item_number IS NULL OR i.allow_item_desc_update_flag = 'Y'
            THEN l.item_description ELSE i.description END AS description,
       l.unit_meas_lookup_code, l.unit_price, l.quantity,
       CAST(CAST(coalesce(l.unit_price, 0) AS DECIMAL(38,8)) * CAST(coalesce(l.quantity, 0) AS DECIMAL(38,8)) AS DECIMAL(38,8)) AS amount
FROM po_lines l
LEFT JOIN (SELECT DISTINCT inventory_item_id, item_number, description, allow_item_desc_update_flag
           FROM item_master WHERE organization_id = 101) i ON i.inventory_item_id = l.item_id
