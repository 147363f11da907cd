WITH {valid}
SELECT 'dq_customer_not_null' AS check_name, CAST(v AS BIGINT) AS violations,
  CASE WHEN v = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM (SELECT count(*) AS v FROM customers WHERE name IS NULL OR email IS NULL OR signup_date IS NULL)
