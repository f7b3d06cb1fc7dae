-- On-hand quantity per item, organization and sub-inventory (NULL quantity as 0).
SELECT inventory_item_id, organization_id, sub_inventory_code,
       CAST(sum(coalesce(quantity, 0)) AS DECIMAL(28,4)) AS onhand_qty
FROM stock_balances WHERE balance_type = 'ONHAND'
GROUP BY ALL
