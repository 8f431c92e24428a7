WITH shared AS (
  SELECT account_code, count(*) AS n FROM account WHERE NULLIF(account_code, '') IS NOT NULL
  GROUP BY account_code HAVING count(*) >= 2
)
SELECT s.account_code, CAST(s.n AS BIGINT) AS accounts,
       CAST((SELECT count(*) FROM agreement g WHERE g.account_id IN
             (SELECT account_id FROM account a WHERE a.account_code = s.account_code)) AS BIGINT) AS agreements
FROM shared s
