-- Net sales and net units per vendor, period and store.
SELECT payment_vendor_nbr, forecastperiod, storenumber,
       CAST(sum(sales_amount) AS DECIMAL(28,4)) AS net_sales,
       CAST(sum(sales_units_before_returns + return_units) AS DECIMAL(28,4)) AS net_units
FROM pos_facts
GROUP BY payment_vendor_nbr, forecastperiod, storenumber
