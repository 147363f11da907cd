WITH {valid}
SELECT customer_id, CAST(unique_categories AS BIGINT) AS unique_categories,
       CAST(unique_products AS BIGINT) AS unique_products, avg_items_per_order
FROM feat_items
