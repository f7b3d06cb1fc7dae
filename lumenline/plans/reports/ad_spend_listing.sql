-- Stored ad spend with customer and master item, newest first (NULL dates first), then customer name and item number.
SELECT c.customer_number, c.customer_name, i.item_number, i.description, w.weekly_ad_amount, w.date_from, w.date_to
FROM weekly_ad w
JOIN cust_accounts c ON c.customer_id = w.cust_account_id
JOIN item_master i ON i.inventory_item_id = w.inventory_item_id AND i.organization_id = 101
ORDER BY w.date_from DESC NULLS FIRST, c.customer_name ASC NULLS LAST, i.item_number ASC NULLS LAST
