WITH tq AS (
-- @quote_term_months
),
ta AS (
-- @agreement_term_months
),
l AS (
  SELECT g.agreement_id, oi.order_item_id, ri.renewal_item_id,
         CASE NULLIF(g.currency, '') WHEN 'GBP' THEN 128000 WHEN 'EUR' THEN 112281 ELSE 100000 END AS rate5,
         CAST(CAST(COALESCE(oi.extended_price, oi.quantity * oi.unit_price) AS DECIMAL(20,4)) * 10000 AS HUGEINT) AS v4,
         CAST(CAST(COALESCE(ri.extended_price, ri.quantity * ri.unit_price) AS DECIMAL(20,4)) * 10000 AS HUGEINT) AS r4,
         CAST(ta.term_months * 10 AS HUGEINT) AS l10, CAST(tq.term_months * 10 AS HUGEINT) AS lr10
  FROM agreement g JOIN ta ON ta.agreement_id = g.agreement_id
  JOIN sales_order so ON so.order_id = g.order_id
  JOIN order_item oi ON oi.order_id = so.order_id
  JOIN product p ON p.product_id = oi.product_id
  LEFT JOIN renewal_quote q ON q.related_quote_id = g.quote_id
  LEFT JOIN tq ON tq.renewal_quote_id = q.renewal_quote_id
  LEFT JOIN renewal_item ri ON ri.renewal_quote_id = q.renewal_quote_id AND ri.product_id = oi.product_id
)
SELECT agreement_id, order_item_id, renewal_item_id,
       CAST(sign(v4) * ((2 * abs(rate5 * v4) + 10000000) // 20000000) / 100 AS DECIMAL(20,2)) AS value_usd,
       CAST(CASE WHEN l10 <> 0 THEN sign(v4) * sign(l10) * ((2 * abs(12 * v4) + abs(10 * l10)) // (2 * abs(10 * l10))) END / 100 AS DECIMAL(20,2)) AS annualized_doc,
       CAST(CASE WHEN l10 <> 0 THEN sign(v4) * sign(l10) * ((2 * abs(12 * rate5 * v4) + abs(1000000 * l10)) // (2 * abs(1000000 * l10))) END / 100 AS DECIMAL(20,2)) AS annualized_usd,
       CAST(sign(r4) * ((2 * abs(rate5 * r4) + 10000000) // 20000000) / 100 AS DECIMAL(20,2)) AS renewal_usd,
       CAST(CASE WHEN lr10 <> 0 THEN sign(r4) * sign(lr10) * ((2 * abs(12 * r4) + abs(10 * lr10)) // (2 * abs(10 * lr10))) END / 100 AS DECIMAL(20,2)) AS annualized_renewal_doc,
       CAST(CASE WHEN lr10 <> 0 THEN sign(r4) * sign(lr10) * ((2 * abs(12 * rate5 * r4) + abs(1000000 * lr10)) // (2 * abs(1000000 * lr10))) END / 100 AS DECIMAL(20,2)) AS annualized_renewal_usd
FROM l
