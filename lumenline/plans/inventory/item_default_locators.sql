-- Warehouse items with attributes, type label and the locator of their latest FG on-hand balance (missing update time as oldest, ties to the higher balance id).
WITH latest AS (
    SELECT inventory_item_id, arg_max(locator, (coalesce(last_update_date, TIMESTAMP '0001-01-01 00:00:00'), balance_id)) AS default_locator
    FROM stock_balances
    WHERE organization_id = 103 AND balance_type = 'ONHAND' AND sub_inventory_code = 'FG' AND locator IS NOT NULL
    GROUP BY inventory_item_id
)
SELECT i.inventory_item_id, i.item_number, i.description, i.inventory_item_status_code, i.item_type,
       CASE i.item_type WHEN 'FG' THEN 'Finished Goods' WHEN 'K' THEN 'Kit' WHEN 'P' THEN 'Parts' WHEN 'SA' THEN 'Sample' END AS item_type_label,
       i.primary_uom_code, i.unit_weight, i.unit_volume, i.unit_length, i.unit_width, i.unit_height, i.box_label,
       i.mp_uom, l.default_locator
FROM item_master i JOIN latest l ON l.inventory_item_id = i.inventory_item_id
WHERE i.organization_id = 103
