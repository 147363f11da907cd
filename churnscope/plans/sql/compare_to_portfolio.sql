WITH {valid},
a AS (
  SELECT avg(CAST(monetary AS DOUBLE)) AS am, avg(CAST(frequency AS DOUBLE)) AS af,
    avg(CAST(recency_days AS DOUBLE)) AS ar FROM features),
long AS (
  SELECT customer_id, 'monetary' AS metric, CAST(monetary AS DOUBLE) AS value, am AS average FROM features, a
  UNION ALL SELECT customer_id, 'frequency', CAST(frequency AS DOUBLE), af FROM features, a
  UNION ALL SELECT customer_id, 'recency_days', CAST(recency_days AS DOUBLE), ar FROM features, a)
SELECT customer_id, metric, value, average,
  CASE WHEN average <> 0 THEN (value - average) / average * 100 END AS pct_diff
FROM long
