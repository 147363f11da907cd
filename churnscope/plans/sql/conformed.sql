-- Base-table rules: first reason per key, and the accepted rows.
raw_cu AS (SELECT DISTINCT * FROM customers),
c_keys AS (SELECT customer_id, count(*) AS n FROM raw_cu GROUP BY customer_id),
c_judged AS (
  SELECT k.customer_id,
    CASE WHEN k.n > 1 THEN 'conflicting_key'
      WHEN c.name IS NULL OR c.email IS NULL OR c.signup_date IS NULL OR c.region IS NULL
        OR c.segment IS NULL THEN 'missing_value'
      WHEN length(c.name) > 100 OR length(c.email) > 150 OR length(c.region) > 50
        OR length(c.segment) > 50 THEN 'too_long'
      WHEN NOT regexp_matches(c.signup_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
        OR try_strptime(c.signup_date, '%Y-%m-%d') IS NULL
        OR strftime(try_strptime(c.signup_date, '%Y-%m-%d'), '%Y-%m-%d') <> c.signup_date
        THEN 'bad_date' END AS reason
  FROM c_keys k JOIN (SELECT DISTINCT ON (customer_id) * FROM raw_cu) c ON c.customer_id = k.customer_id),
raw_po AS (SELECT DISTINCT * FROM purchase_orders),
o_keys AS (SELECT order_id, count(*) AS n FROM raw_po GROUP BY order_id),
o_judged AS (
  SELECT k.order_id,
    CASE WHEN k.n > 1 THEN 'conflicting_key'
      WHEN o.customer_id IS NULL OR o.order_date IS NULL OR o.total_amount IS NULL
        OR o.status IS NULL THEN 'missing_value'
      WHEN length(o.status) > 20 THEN 'too_long'
      WHEN o.customer_id NOT IN (SELECT customer_id FROM c_judged WHERE reason IS NULL)
        THEN 'orphan' END AS reason
  FROM o_keys k JOIN (SELECT DISTINCT ON (order_id) * FROM raw_po) o ON o.order_id = k.order_id),
raw_li AS (SELECT DISTINCT * FROM order_items),
i_keys AS (SELECT item_id, count(*) AS n FROM raw_li GROUP BY item_id),
i_judged AS (
  SELECT k.item_id,
    CASE WHEN k.n > 1 THEN 'conflicting_key'
      WHEN i.order_id IS NULL OR i.product_name IS NULL OR i.category IS NULL
        OR i.quantity IS NULL OR i.unit_price IS NULL THEN 'missing_value'
      WHEN length(i.product_name) > 100 OR length(i.category) > 50 THEN 'too_long'
      WHEN i.order_id NOT IN (SELECT order_id FROM o_judged WHERE reason IS NULL)
        THEN 'orphan' END AS reason
  FROM i_keys k JOIN (SELECT DISTINCT ON (item_id) * FROM raw_li) i ON i.item_id = k.item_id),
acc_customers AS (
  SELECT c.* FROM (SELECT DISTINCT * FROM customers) c
  WHERE c.customer_id IN (SELECT customer_id FROM c_judged WHERE reason IS NULL)),
acc_orders AS (
  SELECT o.* FROM (SELECT DISTINCT * FROM purchase_orders) o
  WHERE o.order_id IN (SELECT order_id FROM o_judged WHERE reason IS NULL)),
acc_items AS (
  SELECT i.* FROM (SELECT DISTINCT * FROM order_items) i
  WHERE i.item_id IN (SELECT item_id FROM i_judged WHERE reason IS NULL))
