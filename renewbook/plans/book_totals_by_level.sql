WITH live AS (
  SELECT a.business_unit_id, c.contact_id AS owner_contact_id, g.account_id, NULLIF(g.currency, '') AS currency,
         CASE g.currency WHEN 'GBP' THEN 1.28 WHEN 'EUR' THEN 1.12281 ELSE 1 END * g.contract_value AS usd
  FROM agreement g JOIN account a ON a.account_id = g.account_id JOIN business_unit b ON b.business_unit_id = a.business_unit_id
  LEFT JOIN sales_position p ON p.position_id = a.position_id LEFT JOIN contact c ON c.contact_id = p.employee_id
  WHERE (g.trial_flag IS NULL OR g.trial_flag IN ('', 'N')) AND g.status = 'Active' AND g.end_ts > TIMESTAMP '2026-01-01'
),
levels AS (
  SELECT 'total' AS level, NULL AS business_unit_id, NULL AS owner_contact_id, NULL AS account_id, NULL AS currency, live.account_id AS a, usd FROM live
  UNION ALL SELECT 'unit', business_unit_id, NULL, NULL, NULL, account_id, usd FROM live
  UNION ALL SELECT 'owner', business_unit_id, owner_contact_id, NULL, NULL, account_id, usd FROM live
  UNION ALL SELECT 'account', business_unit_id, owner_contact_id, account_id, NULL, account_id, usd FROM live
  UNION ALL SELECT 'currency', business_unit_id, NULL, NULL, currency, account_id, usd FROM live
)
SELECT level, business_unit_id, owner_contact_id, account_id, currency, count(*) AS agreements, count(DISTINCT a) AS accounts,
       CAST(COALESCE(round(sum(usd), 2), 0) AS DECIMAL(30,2)) AS monthly_value_usd
FROM levels GROUP BY level, business_unit_id, owner_contact_id, account_id, currency
