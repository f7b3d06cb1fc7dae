-- Allowance report percentages as text: two decimals rounded half up, then a percent sign.
SELECT a.customer_id,
       CAST(CAST(CAST(coalesce(a.allowance * 100, 0) AS DECIMAL(12,4)) AS DECIMAL(38,2)) AS VARCHAR) || '%' AS allowance_text,
       CAST(CAST(CAST(coalesce(a.commission * 100, 0) AS DECIMAL(12,4)) AS DECIMAL(38,2)) AS VARCHAR) || '%' AS commission_text
FROM cust_allowance a JOIN cust_accounts c ON c.customer_id = a.customer_id
