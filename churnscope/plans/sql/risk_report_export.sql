WITH {valid}
SELECT customer_id, recency_days, frequency, monetary, avg_order_value_lifetime,
  avg_order_value_last_3m, trend_ratio, orders_last_3m, orders_first_3m, cancel_rate,
  return_rate, unique_categories, avg_items_per_order, unique_products,
  avg_days_between_orders, p, tier
FROM tiered WHERE p BETWEEN 0.4 AND 1
ORDER BY p DESC, customer_id
