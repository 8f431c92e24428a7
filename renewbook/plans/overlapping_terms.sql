WITH m AS (
-- @monthly_commitment
),
t AS (
  SELECT g.agreement_id, g.account_id, g.agreement_number, CAST(g.start_ts AS DATE) AS first_day, CAST(g.end_ts AS DATE) AS last_day,
         CASE g.currency WHEN 'GBP' THEN 128000 WHEN 'EUR' THEN 112281 ELSE 100000 END * CAST(m.monthly_commitment * 100 AS HUGEINT) AS v7
  FROM agreement g JOIN m ON m.agreement_id = g.agreement_id
  WHERE (g.trial_flag IS NULL OR g.trial_flag IN ('', 'N')) AND g.status IN ('Active', 'Expired') AND CAST(g.end_ts AS DATE) >= CAST(g.start_ts AS DATE)
)
SELECT a.agreement_id, count(b.agreement_id) AS overlapping,
       CAST(COALESCE(sum(sign(b.v7) * ((2 * abs(b.v7) + 100000) // 200000)), 0) / 100 AS DECIMAL(30,2)) AS overlapping_monthly_usd
FROM t a LEFT JOIN t b ON b.account_id = a.account_id AND b.agreement_number <> a.agreement_number
                      AND b.first_day <= a.last_day AND b.last_day >= a.first_day
GROUP BY a.agreement_id
