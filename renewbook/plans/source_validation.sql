WITH links AS (
  SELECT 'account.business_unit_id->business_unit.business_unit_id' AS relation, business_unit_id AS k,
         business_unit_id IN (SELECT business_unit_id FROM business_unit) AS held FROM account
  UNION ALL SELECT 'account.position_id->sales_position.position_id', position_id,
         position_id IN (SELECT position_id FROM sales_position) FROM account
  UNION ALL SELECT 'sales_position.employee_id->contact.contact_id', employee_id,
         employee_id IN (SELECT contact_id FROM contact) FROM sales_position
  UNION ALL SELECT 'agreement.account_id->account.account_id', account_id,
         account_id IN (SELECT account_id FROM account) FROM agreement
  UNION ALL SELECT 'agreement.order_id->sales_order.order_id', order_id,
         order_id IN (SELECT order_id FROM sales_order) FROM agreement
  UNION ALL SELECT 'agreement.person_id->contact.person_id', person_id,
         person_id IN (SELECT person_id FROM contact) FROM agreement
  UNION ALL SELECT 'order_item.order_id->sales_order.order_id', order_id,
         order_id IN (SELECT order_id FROM sales_order) FROM order_item
  UNION ALL SELECT 'order_item.product_id->product.product_id', product_id,
         product_id IN (SELECT product_id FROM product) FROM order_item
  UNION ALL SELECT 'renewal_quote.related_quote_id->agreement.quote_id', related_quote_id,
         related_quote_id IN (SELECT quote_id FROM agreement WHERE quote_id IS NOT NULL) FROM renewal_quote
  UNION ALL SELECT 'renewal_item.renewal_quote_id->renewal_quote.renewal_quote_id', renewal_quote_id,
         renewal_quote_id IN (SELECT renewal_quote_id FROM renewal_quote) FROM renewal_item
  UNION ALL SELECT 'renewal_item.product_id->product.product_id', product_id,
         product_id IN (SELECT product_id FROM product) FROM renewal_item
)
SELECT relation, CAST(count(*) AS BIGINT) AS child_rows,
       CAST(count(*) FILTER (WHERE k IS NULL) AS BIGINT) AS null_keys,
       CAST(count(*) FILTER (WHERE k IS NOT NULL AND NOT COALESCE(held, false)) AS BIGINT) AS orphan_rows
FROM links GROUP BY relation
