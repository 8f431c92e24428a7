SELECT order_item_id, CAST(COALESCE(extended_price, quantity * unit_price) AS DECIMAL(20,4)) AS line_value
FROM order_item
