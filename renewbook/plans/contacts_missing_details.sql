WITH r AS (
-- @agreement_level_report
)
SELECT agreement_label, account_code, contact_last_name, contact_first_name,
       CASE WHEN contact_email IS NULL AND contact_phone IS NULL THEN 'both'
            WHEN contact_email IS NULL THEN 'email' ELSE 'phone' END AS missing
FROM r WHERE contact_email IS NULL OR contact_phone IS NULL
