WITH {valid}
SELECT customer_id, recency_days, frequency, monetary FROM features
