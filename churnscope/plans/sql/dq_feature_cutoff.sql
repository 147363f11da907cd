WITH {valid}
SELECT 'dq_feature_cutoff' AS check_name, CAST(v AS BIGINT) AS violations,
  CASE WHEN v = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM (SELECT CASE WHEN max(order_date) IS NULL OR max(order_date) > DATE '2024-06-30' THEN 1 ELSE 0 END AS v FROM obs WHERE customer_id IN (SELECT customer_id FROM features))
