WITH ranked AS (
  SELECT agreement_number, agreement_id, revision, status,
         row_number() OVER (PARTITION BY agreement_number ORDER BY revision DESC NULLS LAST, last_upd_ts DESC, agreement_id DESC) AS n,
         max(end_ts) FILTER (WHERE status = 'Active') OVER (PARTITION BY agreement_number) AS live_until
  FROM agreement
)
SELECT agreement_number, agreement_id, revision, status, live_until, COALESCE(live_until <= TIMESTAMP '2026-01-01', true) AS ended
FROM ranked WHERE n = 1
