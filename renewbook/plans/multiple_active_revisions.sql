WITH
-- @report_lines
book AS (
  SELECT a.agreement_number, a.revision
  FROM agr a JOIN acct o ON o.account_id = a.account_id JOIN bu ON bu.business_unit_id = o.business_unit_id
  WHERE bu.business_unit_name = 'United Kingdom'
)
SELECT agreement_number, CAST(count(*) AS BIGINT) AS revisions,
       list_sort(list(revision), 'ASC', 'NULLS LAST') AS revision_list
FROM book GROUP BY agreement_number HAVING count(*) >= 2
