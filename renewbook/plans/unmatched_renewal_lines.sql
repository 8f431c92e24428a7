SELECT ri.renewal_item_id, ri.renewal_quote_id, g.agreement_id, ri.product_id
FROM renewal_item ri JOIN renewal_quote q ON q.renewal_quote_id = ri.renewal_quote_id
JOIN agreement g ON g.quote_id = q.related_quote_id
WHERE NOT EXISTS (SELECT 1 FROM order_item oi WHERE oi.order_id = g.order_id AND oi.product_id = ri.product_id)
