WITH
-- @report_lines
done AS (SELECT 1)
SELECT * EXCLUDE (business_unit_id, business_unit_name, agreement_number, revision, agreement_id, account_id, order_item_id)
FROM product_rows_all
WHERE business_unit_name = 'United Kingdom'
ORDER BY account_code NULLS LAST, end_ts NULLS LAST, start_ts NULLS LAST, agreement_number NULLS LAST,
         revision NULLS LAST, product_code NULLS LAST
