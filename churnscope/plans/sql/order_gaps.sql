WITH {valid}
SELECT order_id, customer_id, order_date, CAST(gap AS BIGINT) AS day_gap FROM obs_gaps
