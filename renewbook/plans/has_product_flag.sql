WITH
-- @report_lines
flags AS (
  SELECT *, MAX(CASE WHEN product_code = 'PRD-100000' THEN 'Y' ELSE 'N' END)
              OVER (PARTITION BY account_id, agreement_id) AS has_core_product
  FROM lines
)
SELECT agreement_id, order_item_id, product_code, has_core_product FROM flags
