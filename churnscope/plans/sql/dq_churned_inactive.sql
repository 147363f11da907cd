WITH {valid}
SELECT 'dq_churned_inactive' AS check_name, CAST(v AS BIGINT) AS violations,
  CASE WHEN v = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM (SELECT count(*) AS v FROM labelled l WHERE l.is_churned = 1 AND EXISTS (SELECT 1 FROM vo WHERE vo.customer_id = l.customer_id AND vo.order_date BETWEEN DATE '2024-07-01' AND DATE '2024-08-31'))
