WITH {valid},
u AS (SELECT DISTINCT * FROM order_updates),
s AS (
  SELECT order_id, status FROM (
    SELECT order_id, status, row_number() OVER (
      PARTITION BY order_id ORDER BY changed_at DESC, update_id DESC) AS rn
    FROM u WHERE status IS NOT NULL) WHERE rn = 1),
a AS (
  SELECT order_id, total_amount FROM (
    SELECT order_id, total_amount, row_number() OVER (
      PARTITION BY order_id ORDER BY changed_at DESC, update_id DESC) AS rn
    FROM u WHERE total_amount IS NOT NULL) WHERE rn = 1),
t AS (SELECT order_id, max(changed_at) AS last_changed_at FROM u GROUP BY order_id)
SELECT o.order_id, o.customer_id, o.order_date,
  coalesce(a.total_amount, o.total_amount) AS total_amount,
  coalesce(s.status, o.status) AS status, t.last_changed_at
FROM vo o LEFT JOIN s ON s.order_id = o.order_id LEFT JOIN a ON a.order_id = o.order_id
LEFT JOIN t ON t.order_id = o.order_id
