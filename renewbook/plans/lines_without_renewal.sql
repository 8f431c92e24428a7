WITH
-- @report_lines
done AS (SELECT 1)
SELECT agreement_label, renewal_quote_id, product_code, v AS value_doc
FROM lines
WHERE renewal_quote_id IS NOT NULL AND renewal_item_id IS NULL
