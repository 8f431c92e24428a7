WITH
-- @report_lines
live AS (
  SELECT o.business_unit_id,
         CASE a.currency WHEN 'GBP' THEN 1.28 WHEN 'EUR' THEN 1.12281 ELSE 1 END * a.contract_value AS usd,
         EXISTS (SELECT 1 FROM renewal_quote rq WHERE rq.related_quote_id = a.quote_id) AS quoted
  FROM agr a JOIN acct o ON o.account_id = a.account_id
),
per_unit AS (
  SELECT business_unit_id, count(*) AS n, count(*) FILTER (WHERE quoted) AS nq,
         sum(usd) AS usd, sum(usd) FILTER (WHERE quoted) AS usd_q
  FROM live GROUP BY business_unit_id
)
SELECT b.business_unit_id, b.business_unit_name,
       CAST(COALESCE(p.n, 0) AS BIGINT) AS agreements, CAST(COALESCE(p.nq, 0) AS BIGINT) AS quoted_agreements,
       CAST(COALESCE(round(p.usd, 2), 0) AS DECIMAL(30,2)) AS monthly_value_usd,
       CAST(COALESCE(round(p.usd_q, 2), 0) AS DECIMAL(30,2)) AS quoted_monthly_value_usd,
       CAST(CASE WHEN p.usd <> 0 THEN sign(p.usd_q * p.usd) * ((2 * abs(CAST(p.usd_q * 1000000000 AS HUGEINT)) * 10000 + abs(CAST(p.usd * 1000000000 AS HUGEINT))) // (2 * abs(CAST(p.usd * 1000000000 AS HUGEINT)))) / 100 END AS DECIMAL(20,2)) AS coverage_pct
FROM bu b LEFT JOIN per_unit p ON p.business_unit_id = b.business_unit_id
