-- SKUs out of stock at a store in the vendor's latest period that sold there over its latest 13 periods.
WITH periods AS (
    SELECT payment_vendor_nbr, forecastperiod,
           dense_rank() OVER (PARTITION BY payment_vendor_nbr ORDER BY forecastperiod DESC) AS place
    FROM (SELECT DISTINCT payment_vendor_nbr, forecastperiod FROM pos_facts)
),
numbers AS (
    SELECT payment_vendor_nbr, max(forecastperiod) AS latest, least(count(*), 13) AS periods
    FROM periods GROUP BY payment_vendor_nbr
),
sold AS (
    SELECT payment_vendor_nbr, storenumber, sku, sum(sales_units_before_returns + return_units) AS units
    FROM pos_facts JOIN periods USING (payment_vendor_nbr, forecastperiod)
    WHERE place <= 13 GROUP BY ALL
),
empty AS (
    SELECT f.payment_vendor_nbr, f.storenumber, f.sku
    FROM pos_facts f JOIN numbers n ON n.payment_vendor_nbr = f.payment_vendor_nbr AND n.latest = f.forecastperiod
    GROUP BY ALL
    HAVING count(f.str_oh_units_wkly) > 0 AND NOT bool_or(coalesce(f.str_oh_units_wkly > 0, false))
)
SELECT s.payment_vendor_nbr, s.storenumber, s.sku, n.latest AS forecastperiod, CAST(s.units AS DOUBLE) / n.periods AS weekly_units
FROM sold s JOIN empty e USING (payment_vendor_nbr, storenumber, sku) JOIN numbers n ON n.payment_vendor_nbr = s.payment_vendor_nbr
WHERE s.units > 0
