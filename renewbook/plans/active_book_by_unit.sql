WITH
-- @report_lines
live AS (
  SELECT o.business_unit_id, a.account_id,
         CASE a.currency WHEN 'GBP' THEN 1.28 WHEN 'EUR' THEN 1.12281 ELSE 1 END * a.contract_value AS usd
  FROM agr a JOIN acct o ON o.account_id = a.account_id
),
per_unit AS (
  SELECT business_unit_id, count(*) AS agreements, count(DISTINCT account_id) AS accounts, sum(usd) AS usd
  FROM live GROUP BY business_unit_id
)
SELECT b.business_unit_id, b.business_unit_name,
       CAST(COALESCE(p.agreements, 0) AS BIGINT) AS agreements,
       CAST(COALESCE(p.accounts, 0) AS BIGINT) AS accounts,
       CAST(COALESCE(round(p.usd, 2), 0) AS DECIMAL(30,2)) AS monthly_value_usd
FROM bu b LEFT JOIN per_unit p ON p.business_unit_id = b.business_unit_id
