WITH a AS (
  SELECT agreement_id, account_id, order_id, quote_id, start_ts,
         CASE currency WHEN 'GBP' THEN 128000 WHEN 'EUR' THEN 112281 ELSE 100000 END AS rate5
  FROM agreement
),
quoted AS (
  SELECT DISTINCT i.renewal_item_id, a.agreement_id, a.account_id, i.product_id, q.renewal_start_ts, a.rate5 * CAST(i.unit_price * 10000 AS HUGEINT) AS v9
  FROM renewal_item i JOIN renewal_quote q ON q.renewal_quote_id = i.renewal_quote_id JOIN a ON a.quote_id = q.related_quote_id
),
priced AS (
  SELECT DISTINCT o.order_item_id, a.agreement_id, a.account_id, o.product_id, a.start_ts, a.rate5 * CAST(o.unit_price * 10000 AS HUGEINT) AS v9
  FROM order_item o JOIN a ON a.order_id = o.order_id WHERE o.unit_price IS NOT NULL
),
found AS (
  SELECT q.renewal_item_id, q.agreement_id, p.order_item_id, p.start_ts, p.v9,
         row_number() OVER (PARTITION BY q.renewal_item_id, q.agreement_id ORDER BY p.start_ts DESC, p.order_item_id DESC, p.agreement_id DESC) AS n
  FROM quoted q JOIN priced p ON p.account_id = q.account_id AND p.product_id = q.product_id AND p.start_ts < q.renewal_start_ts
),
cents AS (
  SELECT q.renewal_item_id, q.agreement_id, f.order_item_id, f.start_ts,
         CAST(sign(q.v9) * ((2 * abs(q.v9) + 10000000) // 20000000) / 100 AS DECIMAL(30,2)) AS quoted_usd,
         CAST(sign(f.v9) * ((2 * abs(f.v9) + 10000000) // 20000000) / 100 AS DECIMAL(30,2)) AS last_usd
  FROM quoted q LEFT JOIN found f ON f.renewal_item_id = q.renewal_item_id AND f.agreement_id = q.agreement_id AND f.n = 1
)
SELECT renewal_item_id, agreement_id, order_item_id AS last_order_item_id, start_ts AS last_start_ts, quoted_usd, last_usd,
       quoted_usd - last_usd AS change_usd
FROM cents
