WITH {conformed}
SELECT 'customers' AS table_name, CAST(count(*) AS BIGINT) AS rows_loaded FROM acc_customers
UNION ALL SELECT 'purchase_orders', CAST(count(*) AS BIGINT) FROM acc_orders
UNION ALL SELECT 'order_items', CAST(count(*) AS BIGINT) FROM acc_items
UNION ALL SELECT 'total', CAST((SELECT count(*) FROM acc_customers) + (SELECT count(*) FROM acc_orders)
  + (SELECT count(*) FROM acc_items) AS BIGINT)
