-- Sales per vendor and period against the same week a year earlier, over stores with rows in both.
WITH weeks AS (
    SELECT DISTINCT payment_vendor_nbr, forecastperiod FROM pos_facts WHERE regexp_full_match(forecastperiod, '[0-9]{6}')
),
pairs AS (
    SELECT a.payment_vendor_nbr, a.forecastperiod, b.forecastperiod AS prior
    FROM weeks a JOIN weeks b ON a.payment_vendor_nbr = b.payment_vendor_nbr
     AND right(a.forecastperiod, 2) = right(b.forecastperiod, 2)
     AND CAST(left(a.forecastperiod, 4) AS INTEGER) = CAST(left(b.forecastperiod, 4) AS INTEGER) + 1
),
stores AS (
    SELECT payment_vendor_nbr, forecastperiod, storenumber, sum(sales_amount) AS sales
    FROM pos_facts WHERE storenumber IS NOT NULL GROUP BY ALL
),
shared AS (
    SELECT p.payment_vendor_nbr, p.forecastperiod, count(*) AS n, sum(a.sales) AS now_sales, sum(b.sales) AS prior_sales
    FROM pairs p
    JOIN stores a ON a.payment_vendor_nbr = p.payment_vendor_nbr AND a.forecastperiod = p.forecastperiod
    JOIN stores b ON b.payment_vendor_nbr = p.payment_vendor_nbr AND b.forecastperiod = p.prior AND b.storenumber = a.storenumber
    GROUP BY ALL
)
SELECT p.payment_vendor_nbr, p.forecastperiod, coalesce(n, 0) AS comparable_stores,
       CAST(now_sales AS DECIMAL(28,4)) AS net_sales, CAST(prior_sales AS DECIMAL(28,4)) AS prior_net_sales,
       CASE WHEN prior_sales > 0 THEN CAST(now_sales AS DOUBLE) / CAST(prior_sales AS DOUBLE) END AS sales_ratio
FROM pairs p LEFT JOIN shared USING (payment_vendor_nbr, forecastperiod)
