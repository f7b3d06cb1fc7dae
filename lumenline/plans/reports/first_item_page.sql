-- The first page of 20 master items in number order, with the page count on every row.
SELECT inventory_item_id, item_number,
       CAST(ceil((SELECT count(*) FROM item_master WHERE organization_id = 101) / 20) AS BIGINT) AS page_count
FROM item_master WHERE organization_id = 101
ORDER BY item_number ASC NULLS LAST, inventory_item_id ASC NULLS LAST
LIMIT 20
