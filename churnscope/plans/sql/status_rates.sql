WITH {valid}
SELECT customer_id, cancel_rate, return_rate FROM features
