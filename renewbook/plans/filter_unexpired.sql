SELECT agreement_id, end_ts FROM agreement WHERE end_ts > TIMESTAMP '2026-01-01 00:00:00'
