WITH {valid}
SELECT 'dq_unique_customers' AS check_name, CAST(v AS BIGINT) AS violations,
  CASE WHEN v = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM (SELECT count(*) AS v FROM (SELECT customer_id FROM customers GROUP BY customer_id HAVING count(*) > 1))
