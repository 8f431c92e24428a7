WITH r AS (
-- @agreement_level_report
)
SELECT account_code, CAST(count(*) AS BIGINT) AS agreement_rows,
       CAST(sum(value_usd) AS DECIMAL(30,2)) AS value_usd, CAST(sum(annualized_usd) AS DECIMAL(30,2)) AS annualized_usd,
       CAST(sum(renewal_usd) AS DECIMAL(30,2)) AS renewal_usd,
       CAST(sum(annualized_renewal_usd) AS DECIMAL(30,2)) AS annualized_renewal_usd
FROM r GROUP BY account_code
