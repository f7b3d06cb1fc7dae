-- Master-organization items with id and number, by number then id.
SELECT inventory_item_id, item_number FROM item_master WHERE organization_id = 101
ORDER BY item_number ASC NULLS LAST, inventory_item_id ASC NULLS LAST
