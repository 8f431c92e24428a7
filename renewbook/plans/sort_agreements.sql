SELECT g.agreement_id, NULLIF(a.account_code, '') AS account_code, g.end_ts, g.start_ts, g.agreement_number, g.revision,
       CAST(row_number() OVER (ORDER BY NULLIF(a.account_code, '') NULLS LAST, g.end_ts NULLS LAST, g.start_ts NULLS LAST,
                                        g.agreement_number NULLS LAST, g.revision NULLS LAST, g.agreement_id) AS BIGINT) AS sort_position
FROM agreement g JOIN account a ON a.account_id = g.account_id
