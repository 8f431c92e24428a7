WITH
-- @report_lines
book AS (
  SELECT a.*, o.position_id
  FROM agr a JOIN acct o ON o.account_id = a.account_id JOIN bu ON bu.business_unit_id = o.business_unit_id
  WHERE bu.business_unit_name = 'United Kingdom'
),
flags AS (
  SELECT b.agreement_id,
         COALESCE(b.agreement_number, '') || ':' || COALESCE(CAST(b.revision AS VARCHAR), '') AS agreement_label,
         EXISTS (SELECT 1 FROM sales_order so WHERE so.order_id = b.order_id) AS has_order,
         EXISTS (SELECT 1 FROM order_item oi JOIN product p ON p.product_id = oi.product_id WHERE oi.order_id = b.order_id) AS has_lines,
         EXISTS (SELECT 1 FROM order_item oi JOIN prod p ON p.product_id = oi.product_id WHERE oi.order_id = b.order_id) AS has_reported,
         EXISTS (SELECT 1 FROM sales_position pos JOIN contact c ON c.contact_id = pos.employee_id WHERE pos.position_id = b.position_id) AS has_owner,
         EXISTS (SELECT 1 FROM contact c WHERE c.person_id = b.person_id) AS has_contact
  FROM book b
)
SELECT agreement_id, agreement_label,
       CASE WHEN NOT has_order THEN 'no order' WHEN NOT has_lines THEN 'no lines'
            WHEN NOT has_reported THEN 'excluded products only' WHEN NOT has_owner THEN 'no owner'
            ELSE 'no contact' END AS reason
FROM flags
WHERE NOT (has_order AND has_lines AND has_reported AND has_owner AND has_contact)
