WITH {valid}
SELECT 'dq_unique_order_items' AS check_name, CAST(v AS BIGINT) AS violations,
  CASE WHEN v = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM (SELECT count(*) AS v FROM (SELECT item_id FROM order_items GROUP BY item_id HAVING count(*) > 1))
