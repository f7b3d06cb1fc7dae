-- Customers with no allowance row, by name.
SELECT customer_id, customer_number, customer_name
FROM cust_accounts c
WHERE NOT EXISTS (SELECT 1 FROM cust_allowance a WHERE a.customer_id = c.customer_id)
ORDER BY customer_name
