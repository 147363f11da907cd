WITH {valid}
SELECT c.customer_id, c.name, c.email, c.signup_date, c.region, c.segment,
  f.recency_days, f.frequency, f.monetary, f.avg_order_value_lifetime, f.avg_order_value_last_3m,
  f.trend_ratio, f.orders_last_3m, f.orders_first_3m, f.cancel_rate, f.return_rate,
  f.unique_categories, f.avg_items_per_order, f.unique_products, f.avg_days_between_orders
FROM vc c JOIN features f ON f.customer_id = c.customer_id
