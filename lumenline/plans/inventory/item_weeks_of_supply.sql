-- Weeks that each warehouse item's available stock and open orders last at its POS demand over 13 periods.
WITH available AS (
WITH stock AS (
    SELECT inventory_item_id,
           sum(CASE WHEN balance_type = 'ONHAND' THEN coalesce(quantity, 0) ELSE 0 END) AS onhand,
           sum(CASE WHEN balance_type = 'RESERVED' THEN coalesce(quantity, 0) ELSE 0 END) AS reserved,
           min(CASE WHEN balance_type = 'ONHAND' THEN locator END) AS loc
    FROM stock_balances
    WHERE organization_id = 103 AND sub_inventory_code = 'FG' AND balance_type IN ('ONHAND', 'RESERVED')
    GROUP BY inventory_item_id
),
incoming AS (
    SELECT l.item_id, sum(greatest(coalesce(l.quantity, 0) - coalesce(l.quantity_received, 0), 0)) AS qty
    FROM po_lines l JOIN po_headers h ON h.po_header_id = l.po_header_id
    WHERE h.authorization_status = 'APPROVED' AND l.item_id IS NOT NULL
      AND coalesce(l.cancel_flag, '') <> 'Y' AND (l.closed_code IS NULL OR l.closed_code = 'OPEN')
    GROUP BY l.item_id
)
SELECT i.inventory_item_id, i.item_number, i.description,
       CAST(coalesce(s.onhand, 0) AS DECIMAL(28,4)) AS onhand_qty,
       CAST(coalesce(s.reserved, 0) AS DECIMAL(28,4)) AS allocated_qty,
       CAST(coalesce(s.onhand, 0) - coalesce(s.reserved, 0) AS DECIMAL(28,4)) AS available_qty,
       CAST(coalesce(o.qty, 0) AS DECIMAL(28,4)) AS open_po_qty,
       CASE WHEN s.onhand > 0 THEN s.loc END AS stock_locator
FROM item_master i
LEFT JOIN stock s ON s.inventory_item_id = i.inventory_item_id
LEFT JOIN incoming o ON o.item_id = i.inventory_item_id
WHERE i.organization_id = 103
),
periods AS (
    SELECT payment_vendor_nbr, forecastperiod,
           dense_rank() OVER (PARTITION BY payment_vendor_nbr ORDER BY forecastperiod DESC) AS place
    FROM (SELECT DISTINCT payment_vendor_nbr, forecastperiod FROM pos_facts)
),
numbers AS (SELECT payment_vendor_nbr, least(count(*), 13) AS periods FROM periods GROUP BY payment_vendor_nbr),
sold AS (
    SELECT lower(trim(model_number)) AS model, payment_vendor_nbr, coalesce(sum(sales_units_before_returns + return_units), 0) AS units
    FROM pos_facts JOIN periods USING (payment_vendor_nbr, forecastperiod)
    WHERE place <= 13 GROUP BY ALL
),
demand AS (SELECT model, sum(CAST(units AS DOUBLE) / periods) AS weekly FROM sold JOIN numbers USING (payment_vendor_nbr) GROUP BY model),
supply AS (
    SELECT a.inventory_item_id, a.item_number, a.available_qty, a.open_po_qty, coalesce(d.weekly, 0) AS weekly_units,
           CASE WHEN d.weekly > 0 THEN CAST(a.available_qty + a.open_po_qty AS DOUBLE) / d.weekly END AS weeks_of_supply
    FROM available a LEFT JOIN demand d ON d.model = lower(trim(a.item_number))
)
SELECT * FROM supply
