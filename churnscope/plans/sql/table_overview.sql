SELECT 'customers' AS table_name, CAST(count(*) AS BIGINT) AS row_count, 6 AS column_count,
  'customer_id, name, email, signup_date, region, segment' AS column_names FROM customers
UNION ALL SELECT 'purchase_orders', CAST(count(*) AS BIGINT), 5,
  'order_id, customer_id, order_date, total_amount, status' FROM purchase_orders
UNION ALL SELECT 'order_items', CAST(count(*) AS BIGINT), 6,
  'item_id, order_id, product_name, category, quantity, unit_price' FROM order_items
UNION ALL SELECT 'order_updates', CAST(count(*) AS BIGINT), 7,
  'update_id, order_id, status, total_amount, changed_at, received_at, source' FROM order_updates
UNION ALL SELECT 'score_requests', CAST(count(*) AS BIGINT), 4,
  'request_id, customer_id, requested_at, requested_by' FROM score_requests
UNION ALL SELECT 'retention_playbook', CAST(count(*) AS BIGINT), 5,
  'tier, strategy, action, offer, channel' FROM retention_playbook
UNION ALL SELECT 'customer_labels', CAST(0 AS BIGINT), 0, ''
