-- On hand, reserved and available (on hand minus reserved) per item, organization and sub-inventory.
SELECT inventory_item_id, organization_id, sub_inventory_code,
       CAST(sum(CASE WHEN balance_type = 'ONHAND' THEN coalesce(quantity, 0) ELSE 0 END) AS DECIMAL(28,4)) AS onhand_qty,
       CAST(sum(CASE WHEN balance_type = 'RESERVED' THEN coalesce(quantity, 0) ELSE 0 END) AS DECIMAL(28,4)) AS allocated_qty,
       CAST(sum(CASE WHEN balance_type = 'ONHAND' THEN coalesce(quantity, 0) ELSE -coalesce(quantity, 0) END) AS DECIMAL(28,4)) AS available_qty
FROM stock_balances WHERE balance_type IN ('ONHAND', 'RESERVED')
GROUP BY ALL
