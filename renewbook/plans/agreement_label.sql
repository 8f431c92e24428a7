SELECT agreement_id,
       COALESCE(NULLIF(agreement_number, ''), '') || ':' || COALESCE(CAST(revision AS VARCHAR), '') AS agreement_label
FROM agreement
