-- Ad spend per item and fiscal week, with the item's units in that week and on average in the four weeks before.
WITH spend AS (
    SELECT a.inventory_item_id, w.forecastperiod, sum(a.weekly_ad_amount) AS ad_spend
    FROM weekly_ad a JOIN fiscal_weeks w ON a.date_from BETWEEN w.reportstartingdate AND w.reportendingdate
    GROUP BY ALL
),
places AS (
    SELECT *, row_number() OVER (PARTITION BY payment_vendor_nbr ORDER BY forecastperiod) AS place
    FROM (SELECT DISTINCT payment_vendor_nbr, forecastperiod FROM pos_facts)
),
sold AS (
    SELECT lower(trim(model_number)) AS model, payment_vendor_nbr, place, sum(sales_units_before_returns + return_units) AS units
    FROM pos_facts JOIN places USING (payment_vendor_nbr, forecastperiod)
    GROUP BY ALL
),
numbers AS (SELECT DISTINCT inventory_item_id, lower(trim(item_number)) AS model FROM item_master WHERE organization_id = 101),
per_vendor AS (
    SELECT s.inventory_item_id, s.forecastperiod, p.payment_vendor_nbr,
           sum(CASE WHEN o.place = p.place THEN o.units END) AS now, sum(CASE WHEN o.place < p.place THEN o.units END) AS earlier
    FROM spend s JOIN places p ON p.forecastperiod = s.forecastperiod AND p.place > 4
    LEFT JOIN numbers n ON n.inventory_item_id = s.inventory_item_id
    LEFT JOIN sold o ON o.model = n.model AND o.payment_vendor_nbr = p.payment_vendor_nbr AND o.place BETWEEN p.place - 4 AND p.place
    GROUP BY ALL
),
lift AS (
    SELECT inventory_item_id, forecastperiod, CAST(coalesce(sum(now), 0) AS DECIMAL(28,4)) AS units,
           CAST(CAST(coalesce(sum(earlier), 0) AS DECIMAL(28,4)) * 0.25 AS DECIMAL(28,4)) AS baseline_units
    FROM per_vendor GROUP BY ALL
)
SELECT s.inventory_item_id, s.forecastperiod, CAST(s.ad_spend AS DECIMAL(28,4)) AS ad_spend, l.units, l.baseline_units,
       CAST(l.units - l.baseline_units AS DECIMAL(28,4)) AS lift_units
FROM spend s LEFT JOIN lift l USING (inventory_item_id, forecastperiod)
