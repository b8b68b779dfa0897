SELECT * REPLACE (item_quantity::DECIMAL(16, 2) AS item_quantity)
FROM sales_as_sold WHERE order_item_id IN (SELECT id FROM pending_items)
