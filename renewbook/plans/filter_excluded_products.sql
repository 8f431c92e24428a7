SELECT oi.order_item_id, oi.product_id, p.product_code
FROM order_item oi JOIN product p ON p.product_id = oi.product_id
WHERE NULLIF(p.product_code, '') IS NOT NULL
  AND p.product_code NOT IN ('PRD-100001','PRD-100002','PRD-100003','PRD-100004','PRD-100005','PRD-100006',
                             'PRD-100007','PRD-100008','PRD-100009','PRD-100010','PRD-100011','PRD-100012',
                             'PRD-100013','PRD-100014','PRD-100015','PRD-100016')
