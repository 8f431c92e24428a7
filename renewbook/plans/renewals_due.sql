WITH
-- @report_lines
book AS (
  SELECT a.*, o.account_code
  FROM agr a JOIN acct o ON o.account_id = a.account_id JOIN bu ON bu.business_unit_id = o.business_unit_id
  WHERE bu.business_unit_name = 'United Kingdom' AND a.end_ts <= TIMESTAMP '2026-04-01 00:00:00'
)
SELECT agreement_id,
       COALESCE(agreement_number, '') || ':' || COALESCE(CAST(revision AS VARCHAR), '') AS agreement_label,
       account_code, end_ts,
       CAST(date_diff('day', DATE '2026-01-01', CAST(end_ts AS DATE)) AS INTEGER) AS days_to_end,
       EXISTS (SELECT 1 FROM renewal_quote rq WHERE rq.related_quote_id = book.quote_id) AS has_renewal_quote
FROM book
