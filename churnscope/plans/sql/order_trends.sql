WITH {valid},
m AS (SELECT *, strftime(order_date, '%Y-%m') AS month, lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) AS state FROM vo),
f AS (SELECT customer_id, min(month) AS first_month FROM m GROUP BY customer_id)
SELECT month, count(*) AS orders, CAST(sum(total_amount) AS DECIMAL(22, 2)) AS order_value,
  count(*) FILTER (WHERE state = 'cancelled') / count(*) AS cancel_rate,
  count(*) FILTER (WHERE state = 'returned') / count(*) AS return_rate,
  count(DISTINCT m.customer_id) AS customers,
  count(DISTINCT m.customer_id) FILTER (WHERE month = first_month) AS new_customers,
  count(DISTINCT m.customer_id) FILTER (WHERE month > first_month) AS returning_customers
FROM m JOIN f ON f.customer_id = m.customer_id GROUP BY month ORDER BY month
