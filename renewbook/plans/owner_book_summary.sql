WITH r AS (
-- @agreement_level_report
)
SELECT owner_last_name, owner_first_name, CAST(count(DISTINCT account_code) AS BIGINT) AS accounts,
       CAST(count(*) AS BIGINT) AS agreement_rows,
       CAST(sum(annualized_usd) AS DECIMAL(30,2)) AS annualized_usd,
       CAST(sum(annualized_renewal_usd) AS DECIMAL(30,2)) AS annualized_renewal_usd
FROM r GROUP BY owner_last_name, owner_first_name
