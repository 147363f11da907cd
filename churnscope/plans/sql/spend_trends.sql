WITH {valid}
SELECT customer_id, avg_order_value_lifetime, avg_order_value_last_3m, trend_ratio,
       orders_last_3m, orders_first_3m
FROM features
