WITH {valid},
long AS (
  SELECT customer_id, 'trend_ratio' AS indicator, CAST(trend_ratio AS DOUBLE) AS value FROM features
  UNION ALL SELECT customer_id, 'cancel_rate', CAST(cancel_rate AS DOUBLE) FROM features
  UNION ALL SELECT customer_id, 'return_rate', CAST(return_rate AS DOUBLE) FROM features
  UNION ALL SELECT customer_id, 'avg_days_between_orders', CAST(avg_days_between_orders AS DOUBLE) FROM features)
SELECT customer_id, indicator, value,
  CAST(row_number() OVER (PARTITION BY customer_id ORDER BY value DESC, indicator) AS INTEGER) AS position
FROM long WHERE value IS NOT NULL
