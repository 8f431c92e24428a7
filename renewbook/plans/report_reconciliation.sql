WITH
-- @report_lines
per_line AS (
  SELECT *, CAST(v * 10000 AS HUGEINT) AS v4 FROM lines
),
grouped AS (
  SELECT agreement_number, revision, currency, any_value(rate5) AS rate5, count(*) AS n,
         CAST(sum(v) * 10000 AS HUGEINT) AS sv4,
         sum(sign(v4) * ((2 * abs(rate5 * v4) + 10000000) // 20000000)) AS line_cents
  FROM per_line
  GROUP BY account_code, account_name, subclass, secondary_subclass, owner_last_name, owner_first_name,
           agreement_number, revision, multi_term_flag, multi_term_end_ts, start_ts, end_ts,
           renewal_start_ts, renewal_end_ts, contact_last_name, contact_first_name, contact_email, contact_phone,
           term_type, aar_pct, order_type, currency, contract_value
),
cents AS (
  SELECT *, sign(sv4) * ((2 * abs(rate5 * sv4) + 10000000) // 20000000) AS agr_cents FROM grouped
)
SELECT COALESCE(agreement_number, '') || ':' || COALESCE(CAST(revision AS VARCHAR), '') AS agreement_label,
       currency, CAST(n AS BIGINT) AS lines,
       CAST(agr_cents / 100 AS DECIMAL(20,2)) AS agreement_value_usd,
       CAST(line_cents / 100 AS DECIMAL(30,2)) AS line_value_usd_sum,
       CAST((agr_cents - line_cents) / 100 AS DECIMAL(30,2)) AS difference_usd
FROM cents
