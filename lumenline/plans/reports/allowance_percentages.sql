-- Customers' allowance and commission as percentages, missing rates as 0, by customer name.
SELECT a.customer_id, c.customer_number, c.customer_name,
       CAST(coalesce(a.allowance * 100, 0) AS DECIMAL(12,4)) AS allowance_pct,
       CAST(coalesce(a.commission * 100, 0) AS DECIMAL(12,4)) AS commission_pct,
       a.creation_date
FROM cust_allowance a JOIN cust_accounts c ON c.customer_id = a.customer_id
ORDER BY c.customer_name
