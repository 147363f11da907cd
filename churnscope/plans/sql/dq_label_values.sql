WITH {valid}
SELECT 'dq_label_values' AS check_name, CAST(v AS BIGINT) AS violations,
  CASE WHEN v = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM (SELECT count(*) AS v FROM labelled WHERE is_churned NOT IN (0, 1))
