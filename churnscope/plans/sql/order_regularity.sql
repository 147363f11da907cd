WITH {valid}
SELECT customer_id, avg_days_between_orders FROM features
