WITH {valid}
SELECT 'dq_future_recency' AS check_name, CAST(v AS BIGINT) AS violations,
  CASE WHEN v = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM (SELECT count(*) AS v FROM features f JOIN vo ON vo.customer_id = f.customer_id WHERE vo.order_date BETWEEN DATE '2024-07-01' AND DATE '2024-08-31' AND date_diff('day', vo.order_date, DATE '2024-06-30') = f.recency_days)
