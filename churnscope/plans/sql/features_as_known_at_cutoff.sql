WITH known AS (SELECT DISTINCT * FROM order_updates WHERE received_at < TIMESTAMP '2024-07-01 00:00:00'),
s AS (
  SELECT order_id, arg_max(status, (changed_at, update_id)) AS status
  FROM known WHERE status IS NOT NULL GROUP BY order_id),
a AS (
  SELECT order_id, arg_max(total_amount, (changed_at, update_id)) AS total_amount
  FROM known WHERE total_amount IS NOT NULL GROUP BY order_id),
{valid_as_known}
SELECT * FROM features
