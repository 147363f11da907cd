WITH {conformed}
SELECT 'customers' AS table_name, CAST(customer_id AS BIGINT) AS row_key, reason
FROM c_judged WHERE reason IS NOT NULL
UNION ALL SELECT 'purchase_orders', order_id, reason FROM o_judged WHERE reason IS NOT NULL
UNION ALL SELECT 'order_items', item_id, reason FROM i_judged WHERE reason IS NOT NULL
