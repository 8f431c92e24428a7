SELECT g.agreement_id, so.order_id, oi.order_item_id, oi.product_id, NULLIF(p.product_code, '') AS product_code,
       oi.extended_price, oi.quantity, oi.unit_price
FROM agreement g JOIN sales_order so ON so.order_id = g.order_id
JOIN order_item oi ON oi.order_id = so.order_id
JOIN product p ON p.product_id = oi.product_id
