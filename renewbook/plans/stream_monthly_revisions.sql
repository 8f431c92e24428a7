SELECT a.business_unit_id, CAST(date_trunc('month', g.last_upd_ts) AS DATE) AS month, count(*) AS revisions,
       CAST(COALESCE(round(sum(CASE g.currency WHEN 'GBP' THEN 1.28 WHEN 'EUR' THEN 1.12281 ELSE 1 END * g.contract_value), 2), 0) AS DECIMAL(30,2)) AS contract_value_usd
FROM agreement g JOIN account a ON a.account_id = g.account_id JOIN business_unit b ON b.business_unit_id = a.business_unit_id
GROUP BY ALL
