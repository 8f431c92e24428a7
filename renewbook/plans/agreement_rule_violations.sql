WITH a AS (
  SELECT agreement_id, start_ts, end_ts, revision, currency, trial_flag, status, contract_value
  FROM agreement
)
SELECT agreement_id, 'missing end' AS rule FROM a WHERE end_ts IS NULL
UNION ALL SELECT agreement_id, 'end before start' FROM a WHERE end_ts < start_ts
UNION ALL SELECT agreement_id, 'missing revision' FROM a WHERE revision IS NULL
UNION ALL SELECT agreement_id, 'unknown currency' FROM a WHERE currency IS NULL OR currency NOT IN ('GBP', 'EUR', 'USD')
UNION ALL SELECT agreement_id, 'nonstandard trial flag' FROM a WHERE trial_flag IS NOT NULL AND trial_flag NOT IN ('N', 'Y')
UNION ALL SELECT agreement_id, 'nonstandard status' FROM a
  WHERE status IS NULL OR status NOT IN ('Active', 'Expired', 'Superseded', 'Cancelled', 'Pending', 'Draft')
UNION ALL SELECT agreement_id, 'negative contract value' FROM a WHERE contract_value < 0
