-- Report lines of the standard run (United Kingdom, as of 2026-01-01 00:00,
-- codes PRD-100001..PRD-100016 excluded, GBP 1.28, EUR 1.12281, else 1),
-- written for DuckDB over the raw tables, '' read as NULL.
-- Money is rounded with exact integer arithmetic: rdiv(n, d) rounds n/d half
-- away from zero as sign(n)*sign(d)*((2|n|+|d|) // (2|d|)).
bu AS (
  SELECT business_unit_id, NULLIF(business_unit_name, '') AS business_unit_name FROM business_unit
),
acct AS (
  SELECT account_id, NULLIF(account_code, '') AS account_code, NULLIF(account_name, '') AS account_name,
         NULLIF(subclass, '') AS subclass, NULLIF(secondary_subclass, '') AS secondary_subclass,
         business_unit_id, position_id
  FROM account
),
con AS (
  SELECT contact_id, person_id, NULLIF(last_name, '') AS last_name, NULLIF(first_name, '') AS first_name,
         NULLIF(job_title, '') AS job_title, NULLIF(email, '') AS email, NULLIF(phone, '') AS phone
  FROM contact
),
agr AS (
  SELECT agreement_id, NULLIF(agreement_number, '') AS agreement_number, revision, account_id, order_id,
         person_id, quote_id, start_ts, end_ts, NULLIF(multi_term_flag, '') AS multi_term_flag,
         multi_term_end_ts, NULLIF(term_type, '') AS term_type, aar_pct, NULLIF(currency, '') AS currency,
         contract_value
  FROM agreement
  WHERE COALESCE(NULLIF(trial_flag, ''), 'N') = 'N'
    AND end_ts > TIMESTAMP '2026-01-01 00:00:00'
    AND status = 'Active'
),
prod AS (
  SELECT product_id, NULLIF(product_code, '') AS product_code, NULLIF(product_name, '') AS product_name,
         NULLIF(product_class, '') AS product_class, NULLIF(gtm_type, '') AS gtm_type,
         NULLIF(item_type, '') AS item_type, NULLIF(package_level, '') AS package_level,
         NULLIF(product_type, '') AS product_type
  FROM product
  WHERE NULLIF(product_code, '') IS NOT NULL
    AND product_code NOT IN ('PRD-100001','PRD-100002','PRD-100003','PRD-100004','PRD-100005','PRD-100006',
                             'PRD-100007','PRD-100008','PRD-100009','PRD-100010','PRD-100011','PRD-100012',
                             'PRD-100013','PRD-100014','PRD-100015','PRD-100016')
),
joined_all AS (
  SELECT bu.business_unit_id, bu.business_unit_name, a.agreement_id, a.account_id, oi.order_item_id, ri.renewal_item_id, rq.renewal_quote_id,
         o.account_code, o.account_name, o.subclass, o.secondary_subclass,
         emp.last_name AS owner_last_name, emp.first_name AS owner_first_name, emp.job_title AS owner_job_title,
         a.agreement_number, a.revision,
         COALESCE(a.agreement_number, '') || ':' || COALESCE(CAST(a.revision AS VARCHAR), '') AS agreement_label,
         a.multi_term_flag, a.multi_term_end_ts, a.start_ts, a.end_ts,
         rq.renewal_start_ts, rq.renewal_end_ts,
         ac.last_name AS contact_last_name, ac.first_name AS contact_first_name,
         ac.email AS contact_email, ac.phone AS contact_phone,
         a.term_type, a.aar_pct, NULLIF(so.order_type, '') AS order_type,
         p.product_code, p.product_name, p.product_class, p.gtm_type, p.item_type, p.package_level, p.product_type,
         a.currency, a.contract_value,
         CAST(COALESCE(oi.extended_price, oi.quantity * oi.unit_price) AS DECIMAL(20,4)) AS v,
         CAST(COALESCE(ri.extended_price, ri.quantity * ri.unit_price) AS DECIMAL(20,4)) AS r,
         CASE a.currency WHEN 'GBP' THEN 128000 WHEN 'EUR' THEN 112281 ELSE 100000 END AS rate5,
         a.end_ts + INTERVAL 1 DAY AS e1, a.start_ts AS b1,
         rq.renewal_end_ts + INTERVAL 1 DAY AS e2, rq.renewal_start_ts AS b2
  FROM agr a
  JOIN acct o ON o.account_id = a.account_id
  JOIN bu ON bu.business_unit_id = o.business_unit_id
  JOIN sales_order so ON so.order_id = a.order_id
  JOIN order_item oi ON oi.order_id = so.order_id
  JOIN prod p ON p.product_id = oi.product_id
  JOIN sales_position pos ON pos.position_id = o.position_id
  JOIN con emp ON emp.contact_id = pos.employee_id
  JOIN con ac ON ac.person_id = a.person_id
  LEFT JOIN renewal_quote rq ON rq.related_quote_id = a.quote_id
  LEFT JOIN renewal_item ri ON ri.renewal_quote_id = rq.renewal_quote_id AND ri.product_id = oi.product_id
  WHERE bu.business_unit_name IS NOT NULL
),
termed AS (
  SELECT *,
    -- months between (end + 1 day) and start, in microseconds of a 31-day month
    CAST((12 * (year(e1) - year(b1)) + month(e1) - month(b1)) AS HUGEINT) * 2678400000000
      + CASE WHEN day(e1) = day(b1) OR (CAST(e1 AS DATE) = last_day(e1) AND CAST(b1 AS DATE) = last_day(b1)) THEN 0
             ELSE CAST(day(e1) - day(b1) AS HUGEINT) * 86400000000
                  + (epoch_us(e1) - epoch_us(date_trunc('day', e1))) - (epoch_us(b1) - epoch_us(date_trunc('day', b1))) END
      AS m1_us,
    CAST((12 * (year(e2) - year(b2)) + month(e2) - month(b2)) AS HUGEINT) * 2678400000000
      + CASE WHEN day(e2) = day(b2) OR (CAST(e2 AS DATE) = last_day(e2) AND CAST(b2 AS DATE) = last_day(b2)) THEN 0
             ELSE CAST(day(e2) - day(b2) AS HUGEINT) * 86400000000
                  + (epoch_us(e2) - epoch_us(date_trunc('day', e2))) - (epoch_us(b2) - epoch_us(date_trunc('day', b2))) END
      AS m2_us
  FROM joined_all
),
lines_all AS (
  SELECT *,
    sign(m1_us * 10) * ((2 * abs(m1_us * 10) + 2678400000000) // (2 * 2678400000000)) AS l10,
    sign(m2_us * 10) * ((2 * abs(m2_us * 10) + 2678400000000) // (2 * 2678400000000)) AS lr10
  FROM termed
),
lines AS (
  SELECT * EXCLUDE (business_unit_id, business_unit_name) FROM lines_all
  WHERE business_unit_name = 'United Kingdom'
),
product_rows_all AS (
  SELECT business_unit_id, business_unit_name, agreement_number, revision, agreement_id, account_id, order_item_id,
         account_code, account_name, subclass, secondary_subclass, owner_last_name, owner_first_name,
         owner_job_title, agreement_label, multi_term_flag, multi_term_end_ts, start_ts, end_ts,
         contact_last_name, contact_first_name, contact_email, contact_phone,
         CAST(l10 / 10 AS DECIMAL(5,1)) AS term_months, term_type, aar_pct, order_type,
         product_code, product_name, product_class, gtm_type, item_type, package_level, product_type,
         currency, contract_value,
         CAST(CASE WHEN l10 <> 0 THEN sign(c4) * sign(l10) * ((2 * abs(c4) + abs(10 * l10)) // (2 * abs(10 * l10))) END / 100 AS DECIMAL(20,2)) AS monthly_commitment,
         v AS value_doc,
         CAST(CASE WHEN l10 <> 0 THEN sign(v4) * sign(l10) * ((2 * abs(12 * v4) + abs(10 * l10)) // (2 * abs(10 * l10))) END / 100 AS DECIMAL(20,2)) AS annualized_doc,
         r AS renewal_doc,
         CAST(CASE WHEN lr10 <> 0 THEN sign(r4) * sign(lr10) * ((2 * abs(12 * r4) + abs(10 * lr10)) // (2 * abs(10 * lr10))) END / 100 AS DECIMAL(20,2)) AS annualized_renewal_doc,
         CAST(sign(v4) * ((2 * abs(rate5 * v4) + 10000000) // 20000000) / 100 AS DECIMAL(20,2)) AS value_usd,
         CAST(CASE WHEN l10 <> 0 THEN sign(v4) * sign(l10) * ((2 * abs(12 * rate5 * v4) + abs(1000000 * l10)) // (2 * abs(1000000 * l10))) END / 100 AS DECIMAL(20,2)) AS annualized_usd,
         CAST(sign(r4) * ((2 * abs(rate5 * r4) + 10000000) // 20000000) / 100 AS DECIMAL(20,2)) AS renewal_usd,
         CAST(CASE WHEN lr10 <> 0 THEN sign(r4) * sign(lr10) * ((2 * abs(12 * rate5 * r4) + abs(1000000 * lr10)) // (2 * abs(1000000 * lr10))) END / 100 AS DECIMAL(20,2)) AS annualized_renewal_usd
  FROM (SELECT *, CAST(v * 10000 AS HUGEINT) AS v4, CAST(r * 10000 AS HUGEINT) AS r4,
               CAST(contract_value * 10000 AS HUGEINT) AS c4 FROM lines_all) valued_lines
),
agreement_groups_all AS (
  SELECT business_unit_id, business_unit_name, account_code, account_name, subclass, secondary_subclass, owner_last_name, owner_first_name,
         agreement_number, revision, multi_term_flag, multi_term_end_ts, start_ts, end_ts,
         renewal_start_ts, renewal_end_ts, contact_last_name, contact_first_name, contact_email, contact_phone,
         term_type, aar_pct, order_type, currency, contract_value,
         any_value(l10) AS l10, any_value(lr10) AS lr10, any_value(rate5) AS rate5,
         CAST(sum(v) * 10000 AS HUGEINT) AS sv4, CAST(sum(r) * 10000 AS HUGEINT) AS sr4
  FROM lines_all
  GROUP BY ALL
),
agreement_rows_all AS (
  SELECT business_unit_id, business_unit_name, agreement_number, revision,
         account_code, account_name, subclass, secondary_subclass, owner_last_name, owner_first_name,
         COALESCE(agreement_number, '') || ':' || COALESCE(CAST(revision AS VARCHAR), '') AS agreement_label,
         multi_term_flag, multi_term_end_ts, start_ts, end_ts,
         contact_last_name, contact_first_name, contact_email, contact_phone,
         CAST(l10 / 10 AS DECIMAL(5,1)) AS term_months, term_type, aar_pct, order_type, currency, contract_value,
         CAST(CASE WHEN l10 <> 0 THEN sign(CAST(contract_value * 10000 AS HUGEINT)) * sign(l10) * ((2 * abs(CAST(contract_value * 10000 AS HUGEINT)) + abs(10 * l10)) // (2 * abs(10 * l10))) END / 100 AS DECIMAL(20,2)) AS monthly_commitment,
         CAST(sign(sv4) * ((2 * abs(sv4) + 100) // 200) / 100 AS DECIMAL(20,2)) AS value_doc,
         CAST(CASE WHEN l10 <> 0 THEN sign(sv4) * sign(l10) * ((2 * abs(12 * sv4) + abs(10 * l10)) // (2 * abs(10 * l10))) END / 100 AS DECIMAL(20,2)) AS annualized_doc,
         CAST(sign(sr4) * ((2 * abs(sr4) + 100) // 200) / 100 AS DECIMAL(20,2)) AS renewal_doc,
         CAST(CASE WHEN lr10 <> 0 THEN sign(sr4) * sign(lr10) * ((2 * abs(12 * sr4) + abs(10 * lr10)) // (2 * abs(10 * lr10))) END / 100 AS DECIMAL(20,2)) AS annualized_renewal_doc,
         CAST(sign(sv4) * ((2 * abs(rate5 * sv4) + 10000000) // 20000000) / 100 AS DECIMAL(20,2)) AS value_usd,
         CAST(CASE WHEN l10 <> 0 THEN sign(sv4) * sign(l10) * ((2 * abs(12 * rate5 * sv4) + abs(1000000 * l10)) // (2 * abs(1000000 * l10))) END / 100 AS DECIMAL(20,2)) AS annualized_usd,
         CAST(sign(sr4) * ((2 * abs(rate5 * sr4) + 10000000) // 20000000) / 100 AS DECIMAL(20,2)) AS renewal_usd,
         CAST(CASE WHEN lr10 <> 0 THEN sign(sr4) * sign(lr10) * ((2 * abs(12 * rate5 * sr4) + abs(1000000 * lr10)) // (2 * abs(1000000 * lr10))) END / 100 AS DECIMAL(20,2)) AS annualized_renewal_usd
  FROM agreement_groups_all
),
