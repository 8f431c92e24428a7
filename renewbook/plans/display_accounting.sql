WITH v AS (
  SELECT order_item_id, CAST(COALESCE(extended_price, quantity * unit_price) AS DECIMAL(20,4)) AS line_value FROM order_item
)
SELECT order_item_id, line_value,
       CASE WHEN line_value IS NULL THEN '' WHEN line_value = 0 THEN '-'
            ELSE format('{:,}', CAST(round(line_value, 0) AS BIGINT)) END AS display
FROM v
