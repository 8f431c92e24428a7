SELECT a.account_id, NULLIF(a.account_code, '') AS account_code, a.business_unit_id
FROM account a JOIN business_unit b ON b.business_unit_id = a.business_unit_id
WHERE b.business_unit_name = 'United Kingdom'
