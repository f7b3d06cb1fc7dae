-- Item type codes with their display labels.
SELECT inventory_item_id, organization_id, item_type,
       CASE item_type WHEN 'FG' THEN 'Finished Goods' WHEN 'K' THEN 'Kit' WHEN 'P' THEN 'Parts' WHEN 'SA' THEN 'Sample' END AS item_type_label
FROM item_master
