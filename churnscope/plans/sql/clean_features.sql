WITH {valid}
SELECT customer_id,
  coalesce(CAST(recency_days AS DOUBLE), 0) AS recency_days,
  coalesce(CAST(frequency AS DOUBLE), 0) AS frequency,
  coalesce(CAST(monetary AS DOUBLE), 0) AS monetary,
  coalesce(avg_order_value_lifetime, 0) AS avg_order_value_lifetime,
  coalesce(avg_order_value_last_3m, 0) AS avg_order_value_last_3m,
  coalesce(trend_ratio, 0) AS trend_ratio,
  coalesce(CAST(orders_last_3m AS DOUBLE), 0) AS orders_last_3m,
  coalesce(CAST(orders_first_3m AS DOUBLE), 0) AS orders_first_3m,
  coalesce(cancel_rate, 0) AS cancel_rate,
  coalesce(return_rate, 0) AS return_rate,
  coalesce(CAST(unique_categories AS DOUBLE), 0) AS unique_categories,
  coalesce(avg_items_per_order, 0) AS avg_items_per_order,
  coalesce(CAST(unique_products AS DOUBLE), 0) AS unique_products,
  coalesce(CAST(avg_days_between_orders AS DOUBLE), 0) AS avg_days_between_orders
FROM features
