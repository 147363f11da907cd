WITH {valid}
SELECT 'dq_items_reference_orders' AS check_name, CAST(v AS BIGINT) AS violations,
  CASE WHEN v = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM (SELECT count(*) AS v FROM order_items i WHERE NOT EXISTS (SELECT 1 FROM purchase_orders o WHERE o.order_id = i.order_id))
