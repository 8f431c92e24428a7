WITH terms AS (
-- @agreement_term_months
),
l AS (
  SELECT g.agreement_id, oi.order_item_id, CAST(t.term_months * 10 AS HUGEINT) AS l10,
         CAST(CAST(COALESCE(oi.extended_price, oi.quantity * oi.unit_price) AS DECIMAL(20,4)) * 10000 AS HUGEINT) AS v4
  FROM agreement g JOIN terms t ON t.agreement_id = g.agreement_id
  JOIN sales_order so ON so.order_id = g.order_id
  JOIN order_item oi ON oi.order_id = so.order_id
)
SELECT agreement_id, order_item_id,
       CAST(CASE WHEN l10 <> 0 THEN sign(v4) * sign(l10) * ((2 * abs(12 * v4) + abs(10 * l10)) // (2 * abs(10 * l10))) END / 100 AS DECIMAL(20,2)) AS annualized_doc
FROM l
