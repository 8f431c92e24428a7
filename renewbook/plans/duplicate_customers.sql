-- Accounts with an equal code, or an equal name and a shared contact person, followed through any chain of links.
WITH RECURSIVE named AS (
  SELECT account_id, NULLIF(lower(trim(account_code)), '') AS code, NULLIF(lower(trim(account_name)), '') AS name FROM account
),
people AS (
  SELECT DISTINCT n.account_id, n.name, a.person_id FROM named n JOIN agreement a USING (account_id) WHERE n.name IS NOT NULL AND a.person_id IS NOT NULL
),
links AS (
  SELECT x.account_id AS a, y.account_id AS b FROM named x JOIN named y ON x.code = y.code
  UNION
  SELECT x.account_id, y.account_id FROM people x JOIN people y ON x.name = y.name AND x.person_id = y.person_id
),
reached AS (
  SELECT account_id AS a, account_id AS b FROM named
  UNION
  SELECT r.a, l.b FROM reached r JOIN links l ON l.a = r.b
)
SELECT a AS account_id, min(b) AS customer_id, count(DISTINCT b) AS accounts FROM reached GROUP BY a
