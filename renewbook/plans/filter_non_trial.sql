SELECT agreement_id, NULLIF(trial_flag, '') AS trial_flag FROM agreement
WHERE trial_flag IS NULL OR trial_flag IN ('', 'N')
