-- Totals of the suite and the gate outcome.
WITH {valid},
suite_results AS (
SELECT 'schema' AS suite, * FROM (
SELECT 'dq_unique_customers' AS check_name, CAST(v AS BIGINT) AS violations,
  CASE WHEN v = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM (SELECT count(*) AS v FROM (SELECT customer_id FROM customers GROUP BY customer_id HAVING count(*) > 1)))
UNION ALL
SELECT 'schema' AS suite, * FROM (
SELECT 'dq_unique_orders' AS check_name, CAST(v AS BIGINT) AS violations,
  CASE WHEN v = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM (SELECT count(*) AS v FROM (SELECT order_id FROM purchase_orders GROUP BY order_id HAVING count(*) > 1)))
UNION ALL
SELECT 'schema' AS suite, * FROM (
SELECT 'dq_unique_order_items' AS check_name, CAST(v AS BIGINT) AS violations,
  CASE WHEN v = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM (SELECT count(*) AS v FROM (SELECT item_id FROM order_items GROUP BY item_id HAVING count(*) > 1)))
UNION ALL
SELECT 'schema' AS suite, * FROM (
SELECT 'dq_customer_not_null' AS check_name, CAST(v AS BIGINT) AS violations,
  CASE WHEN v = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM (SELECT count(*) AS v FROM customers WHERE name IS NULL OR email IS NULL OR signup_date IS NULL))
UNION ALL
SELECT 'schema' AS suite, * FROM (
SELECT 'dq_orders_reference_customers' AS check_name, CAST(v AS BIGINT) AS violations,
  CASE WHEN v = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM (SELECT count(*) AS v FROM purchase_orders o WHERE NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = o.customer_id)))
UNION ALL
SELECT 'schema' AS suite, * FROM (
SELECT 'dq_items_reference_orders' AS check_name, CAST(v AS BIGINT) AS violations,
  CASE WHEN v = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM (SELECT count(*) AS v FROM order_items i WHERE NOT EXISTS (SELECT 1 FROM purchase_orders o WHERE o.order_id = i.order_id)))
UNION ALL
SELECT 'target' AS suite, * FROM (
SELECT 'dq_churned_inactive' AS check_name, CAST(v AS BIGINT) AS violations,
  CASE WHEN v = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM (SELECT count(*) AS v FROM labelled l WHERE l.is_churned = 1 AND EXISTS (SELECT 1 FROM vo WHERE vo.customer_id = l.customer_id AND vo.order_date BETWEEN DATE '2024-07-01' AND DATE '2024-08-31')))
UNION ALL
SELECT 'target' AS suite, * FROM (
SELECT 'dq_retained_active' AS check_name, CAST(v AS BIGINT) AS violations,
  CASE WHEN v = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM (SELECT count(*) AS v FROM labelled l WHERE l.is_churned = 0 AND NOT EXISTS (SELECT 1 FROM vo WHERE vo.customer_id = l.customer_id AND vo.order_date BETWEEN DATE '2024-07-01' AND DATE '2024-08-31')))
UNION ALL
SELECT 'target' AS suite, * FROM (
SELECT 'dq_label_population' AS check_name, CAST(v AS BIGINT) AS violations,
  CASE WHEN v = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM (SELECT count(*) AS v FROM labelled l WHERE NOT EXISTS (SELECT 1 FROM obs WHERE obs.customer_id = l.customer_id)))
UNION ALL
SELECT 'target' AS suite, * FROM (
SELECT 'dq_label_values' AS check_name, CAST(v AS BIGINT) AS violations,
  CASE WHEN v = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM (SELECT count(*) AS v FROM labelled WHERE is_churned NOT IN (0, 1)))
UNION ALL
SELECT 'leakage' AS suite, * FROM (
SELECT 'dq_feature_cutoff' AS check_name, CAST(v AS BIGINT) AS violations,
  CASE WHEN v = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM (SELECT CASE WHEN max(order_date) IS NULL OR max(order_date) > DATE '2024-06-30' THEN 1 ELSE 0 END AS v FROM obs WHERE customer_id IN (SELECT customer_id FROM features)))
UNION ALL
SELECT 'leakage' AS suite, * FROM (
SELECT 'dq_recency_non_negative' AS check_name, CAST(v AS BIGINT) AS violations,
  CASE WHEN v = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM (SELECT count(*) AS v FROM features WHERE recency_days < 0))
UNION ALL
SELECT 'leakage' AS suite, * FROM (
SELECT 'dq_labels_have_features' AS check_name, CAST(v AS BIGINT) AS violations,
  CASE WHEN v = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM (SELECT count(*) AS v FROM labelled l WHERE NOT EXISTS (SELECT 1 FROM features f WHERE f.customer_id = l.customer_id)))
UNION ALL
SELECT 'leakage' AS suite, * FROM (
SELECT 'dq_future_recency' AS check_name, CAST(v AS BIGINT) AS violations,
  CASE WHEN v = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM (SELECT count(*) AS v FROM features f JOIN vo ON vo.customer_id = f.customer_id WHERE vo.order_date BETWEEN DATE '2024-07-01' AND DATE '2024-08-31' AND date_diff('day', vo.order_date, DATE '2024-06-30') = f.recency_days)))
SELECT CAST(count(*) AS BIGINT) AS checks,
  CAST(count(*) FILTER (WHERE status = 'PASS') AS BIGINT) AS passed,
  CAST(count(*) FILTER (WHERE status IN ('FAIL', 'ERROR')) AS BIGINT) AS failed,
  CASE WHEN count(*) FILTER (WHERE status IN ('FAIL', 'ERROR')) = 0 AND count(*) > 0
       THEN 'PASS' ELSE 'FAIL' END AS outcome
FROM suite_results
