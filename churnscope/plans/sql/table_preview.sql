WITH
c AS (SELECT DISTINCT * FROM customers
      ORDER BY customer_id NULLS FIRST, name NULLS FIRST, email NULLS FIRST,
               signup_date NULLS FIRST, region NULLS FIRST, segment NULLS FIRST LIMIT 5),
o AS (SELECT DISTINCT * FROM purchase_orders
      ORDER BY order_id NULLS FIRST, customer_id NULLS FIRST, order_date NULLS FIRST,
               total_amount NULLS FIRST, status NULLS FIRST LIMIT 5),
i AS (SELECT DISTINCT * FROM order_items
      ORDER BY item_id NULLS FIRST, order_id NULLS FIRST, product_name NULLS FIRST,
               category NULLS FIRST, quantity NULLS FIRST, unit_price NULLS FIRST LIMIT 5)
SELECT 'customers' AS table_name,
  CAST(row_number() OVER (ORDER BY customer_id NULLS FIRST, name NULLS FIRST, email NULLS FIRST,
       signup_date NULLS FIRST, region NULLS FIRST, segment NULLS FIRST) AS INTEGER) AS position,
  customer_id AS key,
  concat_ws('|', coalesce(CAST(customer_id AS VARCHAR), ''), coalesce(name, ''), coalesce(email, ''),
            coalesce(signup_date, ''), coalesce(region, ''), coalesce(segment, '')) AS row_text
FROM c
UNION ALL
SELECT 'purchase_orders',
  CAST(row_number() OVER (ORDER BY order_id NULLS FIRST, customer_id NULLS FIRST, order_date NULLS FIRST,
       total_amount NULLS FIRST, status NULLS FIRST) AS INTEGER),
  order_id,
  concat_ws('|', coalesce(CAST(order_id AS VARCHAR), ''), coalesce(CAST(customer_id AS VARCHAR), ''),
            coalesce(CAST(order_date AS VARCHAR), ''), coalesce(CAST(total_amount AS VARCHAR), ''),
            coalesce(status, ''))
FROM o
UNION ALL
SELECT 'order_items',
  CAST(row_number() OVER (ORDER BY item_id NULLS FIRST, order_id NULLS FIRST, product_name NULLS FIRST,
       category NULLS FIRST, quantity NULLS FIRST, unit_price NULLS FIRST) AS INTEGER),
  item_id,
  concat_ws('|', coalesce(CAST(item_id AS VARCHAR), ''), coalesce(CAST(order_id AS VARCHAR), ''),
            coalesce(product_name, ''), coalesce(category, ''), coalesce(CAST(quantity AS VARCHAR), ''),
            coalesce(CAST(unit_price AS VARCHAR), ''))
FROM i
