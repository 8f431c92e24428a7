SELECT agreement_id,
       COALESCE(strftime(start_ts, '%d-%b-%y'), '') AS start_display,
       COALESCE(strftime(end_ts, '%d-%b-%y'), '') AS end_display,
       COALESCE(strftime(multi_term_end_ts, '%d-%b-%y'), '') AS multi_term_end_display
FROM agreement
