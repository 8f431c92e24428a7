SELECT g.agreement_id, oi.order_item_id, q.renewal_quote_id, ri.renewal_item_id,
       ri.extended_price AS renewal_extended_price, ri.quantity AS renewal_quantity, ri.unit_price AS renewal_unit_price
FROM agreement g JOIN sales_order so ON so.order_id = g.order_id
JOIN order_item oi ON oi.order_id = so.order_id
JOIN product p ON p.product_id = oi.product_id
LEFT JOIN renewal_quote q ON q.related_quote_id = g.quote_id
LEFT JOIN renewal_item ri ON ri.renewal_quote_id = q.renewal_quote_id AND ri.product_id = oi.product_id
