WITH
-- @report_lines
book AS (
  SELECT a.agreement_id, a.order_id
  FROM agr a JOIN acct o ON o.account_id = a.account_id JOIN bu ON bu.business_unit_id = o.business_unit_id
  WHERE bu.business_unit_name = 'United Kingdom'
)
SELECT b.agreement_id, oi.order_item_id, NULLIF(p.product_code, '') AS product_code,
       CASE WHEN NULLIF(p.product_code, '') IS NULL THEN 'no code' ELSE 'excluded code' END AS reason
FROM book b
JOIN sales_order so ON so.order_id = b.order_id
JOIN order_item oi ON oi.order_id = so.order_id
JOIN product p ON p.product_id = oi.product_id
WHERE NULLIF(p.product_code, '') IS NULL
   OR p.product_code IN ('PRD-100001','PRD-100002','PRD-100003','PRD-100004','PRD-100005','PRD-100006',
                         'PRD-100007','PRD-100008','PRD-100009','PRD-100010','PRD-100011','PRD-100012',
                         'PRD-100013','PRD-100014','PRD-100015','PRD-100016')
