WITH {valid}
SELECT 'dq_label_population' AS check_name, CAST(v AS BIGINT) AS violations,
  CASE WHEN v = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM (SELECT count(*) AS v FROM labelled l WHERE NOT EXISTS (SELECT 1 FROM obs WHERE obs.customer_id = l.customer_id))
