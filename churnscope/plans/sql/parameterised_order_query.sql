WITH {valid}
SELECT order_id, customer_id, order_date, total_amount, status FROM vo
WHERE customer_id = 1000042 AND order_date BETWEEN DATE '2024-03-01' AND DATE '2024-03-31'
