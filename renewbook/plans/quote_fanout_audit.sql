WITH
-- @report_lines
reported AS (SELECT DISTINCT agreement_id FROM lines),
per_quote AS (
  SELECT related_quote_id, count(*) AS quotes,
         count(DISTINCT (COALESCE(CAST(renewal_start_ts AS VARCHAR), '~'), COALESCE(CAST(renewal_end_ts AS VARCHAR), '~'))) AS periods
  FROM renewal_quote GROUP BY related_quote_id HAVING count(*) >= 2
)
SELECT g.agreement_id,
       COALESCE(NULLIF(g.agreement_number, ''), '') || ':' || COALESCE(CAST(g.revision AS VARCHAR), '') AS agreement_label,
       CAST(p.quotes AS BIGINT) AS quotes, CAST(p.periods AS BIGINT) AS periods
FROM agreement g JOIN reported r ON r.agreement_id = g.agreement_id
JOIN per_quote p ON p.related_quote_id = g.quote_id
