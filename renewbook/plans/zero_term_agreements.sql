WITH terms AS (
-- @agreement_term_months
)
SELECT a.agreement_id,
       COALESCE(NULLIF(a.agreement_number, ''), '') || ':' || COALESCE(CAST(a.revision AS VARCHAR), '') AS agreement_label,
       a.start_ts, a.end_ts, t.term_months
FROM agreement a JOIN terms t ON t.agreement_id = a.agreement_id
WHERE t.term_months = 0
