-- The three best products that an account lacks, by the largest share of a held product's holders that hold them.
WITH
-- @report_lines
held AS (
  SELECT DISTINCT a.account_id, oi.product_id
  FROM agr a
  JOIN acct o ON o.account_id = a.account_id
  JOIN bu ON bu.business_unit_id = o.business_unit_id
  JOIN order_item oi ON oi.order_id = a.order_id
  JOIN prod p ON p.product_id = oi.product_id
  WHERE bu.business_unit_name = 'United Kingdom'
),
holders AS (SELECT product_id, count(*) AS n FROM held GROUP BY product_id),
shares AS (
  SELECT x.product_id AS p, y.product_id AS q, count(*) / any_value(h.n) AS share
  FROM held x JOIN held y ON y.account_id = x.account_id AND y.product_id <> x.product_id JOIN holders h ON h.product_id = x.product_id
  GROUP BY x.product_id, y.product_id HAVING count(*) >= 5
),
scored AS (
  SELECT h.account_id, s.q AS product_id, s.share AS score, s.p AS held_product_id
  FROM held h JOIN shares s ON s.p = h.product_id
  WHERE NOT EXISTS (SELECT 1 FROM held o WHERE o.account_id = h.account_id AND o.product_id = s.q)
  QUALIFY row_number() OVER (PARTITION BY h.account_id, s.q ORDER BY s.share DESC, s.p) = 1
)
SELECT account_id, CAST(row_number() OVER (PARTITION BY account_id ORDER BY score DESC, product_id) AS INTEGER) AS position, product_id, score, held_product_id
FROM scored QUALIFY position <= 3
