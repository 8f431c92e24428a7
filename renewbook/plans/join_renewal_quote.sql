SELECT g.agreement_id, q.renewal_quote_id, q.renewal_start_ts, q.renewal_end_ts
FROM agreement g LEFT JOIN renewal_quote q ON q.related_quote_id = g.quote_id
