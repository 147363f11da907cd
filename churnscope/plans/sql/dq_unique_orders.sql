WITH {valid}
SELECT 'dq_unique_orders' AS check_name, CAST(v AS BIGINT) AS violations,
  CASE WHEN v = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM (SELECT count(*) AS v FROM (SELECT order_id FROM purchase_orders GROUP BY order_id HAVING count(*) > 1))
