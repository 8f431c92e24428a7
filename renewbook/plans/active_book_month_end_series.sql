WITH
-- @report_lines
points AS (
  SELECT CAST(ts AS TIMESTAMP) AS as_of_ts
  FROM generate_series(TIMESTAMP '2024-02-01', TIMESTAMP '2027-01-01', INTERVAL 1 MONTH) g(ts)
),
live AS (
  SELECT o.business_unit_id, g.end_ts,
         CASE NULLIF(g.currency, '') WHEN 'GBP' THEN 1.28 WHEN 'EUR' THEN 1.12281 ELSE 1 END * g.contract_value AS usd
  FROM agreement g JOIN account o ON o.account_id = g.account_id
  WHERE g.status = 'Active' AND COALESCE(NULLIF(g.trial_flag, ''), 'N') = 'N'
),
counted AS (
  SELECT p.as_of_ts, l.business_unit_id, count(*) AS n, sum(l.usd) AS usd
  FROM points p JOIN live l ON l.end_ts > p.as_of_ts
  GROUP BY p.as_of_ts, l.business_unit_id
)
SELECT p.as_of_ts, b.business_unit_id, CAST(COALESCE(c.n, 0) AS BIGINT) AS agreements,
       CAST(COALESCE(round(c.usd, 2), 0) AS DECIMAL(30,2)) AS monthly_value_usd
FROM points p CROSS JOIN business_unit b
LEFT JOIN counted c ON c.as_of_ts = p.as_of_ts AND c.business_unit_id = b.business_unit_id
