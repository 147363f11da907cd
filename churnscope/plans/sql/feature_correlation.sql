-- Pearson r of every feature pair over rows where both are present.
WITH {valid}
SELECT 'recency_days' AS a, 'frequency' AS b, CASE WHEN count(*) FILTER (WHERE recency_days IS NOT NULL AND frequency IS NOT NULL) >= 2
  AND stddev_samp(CAST(recency_days AS DOUBLE)) FILTER (WHERE recency_days IS NOT NULL AND frequency IS NOT NULL) > 0
  AND stddev_samp(CAST(frequency AS DOUBLE)) FILTER (WHERE recency_days IS NOT NULL AND frequency IS NOT NULL) > 0
  THEN corr(CAST(recency_days AS DOUBLE), CAST(frequency AS DOUBLE)) END AS r FROM prof
UNION ALL
SELECT 'recency_days' AS a, 'monetary' AS b, CASE WHEN count(*) FILTER (WHERE recency_days IS NOT NULL AND monetary IS NOT NULL) >= 2
  AND stddev_samp(CAST(recency_days AS DOUBLE)) FILTER (WHERE recency_days IS NOT NULL AND monetary IS NOT NULL) > 0
  AND stddev_samp(CAST(monetary AS DOUBLE)) FILTER (WHERE recency_days IS NOT NULL AND monetary IS NOT NULL) > 0
  THEN corr(CAST(recency_days AS DOUBLE), CAST(monetary AS DOUBLE)) END AS r FROM prof
UNION ALL
SELECT 'recency_days' AS a, 'avg_order_value_lifetime' AS b, CASE WHEN count(*) FILTER (WHERE recency_days IS NOT NULL AND avg_order_value_lifetime IS NOT NULL) >= 2
  AND stddev_samp(CAST(recency_days AS DOUBLE)) FILTER (WHERE recency_days IS NOT NULL AND avg_order_value_lifetime IS NOT NULL) > 0
  AND stddev_samp(CAST(avg_order_value_lifetime AS DOUBLE)) FILTER (WHERE recency_days IS NOT NULL AND avg_order_value_lifetime IS NOT NULL) > 0
  THEN corr(CAST(recency_days AS DOUBLE), CAST(avg_order_value_lifetime AS DOUBLE)) END AS r FROM prof
UNION ALL
SELECT 'recency_days' AS a, 'avg_order_value_last_3m' AS b, CASE WHEN count(*) FILTER (WHERE recency_days IS NOT NULL AND avg_order_value_last_3m IS NOT NULL) >= 2
  AND stddev_samp(CAST(recency_days AS DOUBLE)) FILTER (WHERE recency_days IS NOT NULL AND avg_order_value_last_3m IS NOT NULL) > 0
  AND stddev_samp(CAST(avg_order_value_last_3m AS DOUBLE)) FILTER (WHERE recency_days IS NOT NULL AND avg_order_value_last_3m IS NOT NULL) > 0
  THEN corr(CAST(recency_days AS DOUBLE), CAST(avg_order_value_last_3m AS DOUBLE)) END AS r FROM prof
UNION ALL
SELECT 'recency_days' AS a, 'trend_ratio' AS b, CASE WHEN count(*) FILTER (WHERE recency_days IS NOT NULL AND trend_ratio IS NOT NULL) >= 2
  AND stddev_samp(CAST(recency_days AS DOUBLE)) FILTER (WHERE recency_days IS NOT NULL AND trend_ratio IS NOT NULL) > 0
  AND stddev_samp(CAST(trend_ratio AS DOUBLE)) FILTER (WHERE recency_days IS NOT NULL AND trend_ratio IS NOT NULL) > 0
  THEN corr(CAST(recency_days AS DOUBLE), CAST(trend_ratio AS DOUBLE)) END AS r FROM prof
UNION ALL
SELECT 'recency_days' AS a, 'orders_last_3m' AS b, CASE WHEN count(*) FILTER (WHERE recency_days IS NOT NULL AND orders_last_3m IS NOT NULL) >= 2
  AND stddev_samp(CAST(recency_days AS DOUBLE)) FILTER (WHERE recency_days IS NOT NULL AND orders_last_3m IS NOT NULL) > 0
  AND stddev_samp(CAST(orders_last_3m AS DOUBLE)) FILTER (WHERE recency_days IS NOT NULL AND orders_last_3m IS NOT NULL) > 0
  THEN corr(CAST(recency_days AS DOUBLE), CAST(orders_last_3m AS DOUBLE)) END AS r FROM prof
UNION ALL
SELECT 'recency_days' AS a, 'orders_first_3m' AS b, CASE WHEN count(*) FILTER (WHERE recency_days IS NOT NULL AND orders_first_3m IS NOT NULL) >= 2
  AND stddev_samp(CAST(recency_days AS DOUBLE)) FILTER (WHERE recency_days IS NOT NULL AND orders_first_3m IS NOT NULL) > 0
  AND stddev_samp(CAST(orders_first_3m AS DOUBLE)) FILTER (WHERE recency_days IS NOT NULL AND orders_first_3m IS NOT NULL) > 0
  THEN corr(CAST(recency_days AS DOUBLE), CAST(orders_first_3m AS DOUBLE)) END AS r FROM prof
UNION ALL
SELECT 'recency_days' AS a, 'cancel_rate' AS b, CASE WHEN count(*) FILTER (WHERE recency_days IS NOT NULL AND cancel_rate IS NOT NULL) >= 2
  AND stddev_samp(CAST(recency_days AS DOUBLE)) FILTER (WHERE recency_days IS NOT NULL AND cancel_rate IS NOT NULL) > 0
  AND stddev_samp(CAST(cancel_rate AS DOUBLE)) FILTER (WHERE recency_days IS NOT NULL AND cancel_rate IS NOT NULL) > 0
  THEN corr(CAST(recency_days AS DOUBLE), CAST(cancel_rate AS DOUBLE)) END AS r FROM prof
UNION ALL
SELECT 'recency_days' AS a, 'return_rate' AS b, CASE WHEN count(*) FILTER (WHERE recency_days IS NOT NULL AND return_rate IS NOT NULL) >= 2
  AND stddev_samp(CAST(recency_days AS DOUBLE)) FILTER (WHERE recency_days IS NOT NULL AND return_rate IS NOT NULL) > 0
  AND stddev_samp(CAST(return_rate AS DOUBLE)) FILTER (WHERE recency_days IS NOT NULL AND return_rate IS NOT NULL) > 0
  THEN corr(CAST(recency_days AS DOUBLE), CAST(return_rate AS DOUBLE)) END AS r FROM prof
UNION ALL
SELECT 'recency_days' AS a, 'unique_categories' AS b, CASE WHEN count(*) FILTER (WHERE recency_days IS NOT NULL AND unique_categories IS NOT NULL) >= 2
  AND stddev_samp(CAST(recency_days AS DOUBLE)) FILTER (WHERE recency_days IS NOT NULL AND unique_categories IS NOT NULL) > 0
  AND stddev_samp(CAST(unique_categories AS DOUBLE)) FILTER (WHERE recency_days IS NOT NULL AND unique_categories IS NOT NULL) > 0
  THEN corr(CAST(recency_days AS DOUBLE), CAST(unique_categories AS DOUBLE)) END AS r FROM prof
UNION ALL
SELECT 'recency_days' AS a, 'avg_items_per_order' AS b, CASE WHEN count(*) FILTER (WHERE recency_days IS NOT NULL AND avg_items_per_order IS NOT NULL) >= 2
  AND stddev_samp(CAST(recency_days AS DOUBLE)) FILTER (WHERE recency_days IS NOT NULL AND avg_items_per_order IS NOT NULL) > 0
  AND stddev_samp(CAST(avg_items_per_order AS DOUBLE)) FILTER (WHERE recency_days IS NOT NULL AND avg_items_per_order IS NOT NULL) > 0
  THEN corr(CAST(recency_days AS DOUBLE), CAST(avg_items_per_order AS DOUBLE)) END AS r FROM prof
UNION ALL
SELECT 'recency_days' AS a, 'unique_products' AS b, CASE WHEN count(*) FILTER (WHERE recency_days IS NOT NULL AND unique_products IS NOT NULL) >= 2
  AND stddev_samp(CAST(recency_days AS DOUBLE)) FILTER (WHERE recency_days IS NOT NULL AND unique_products IS NOT NULL) > 0
  AND stddev_samp(CAST(unique_products AS DOUBLE)) FILTER (WHERE recency_days IS NOT NULL AND unique_products IS NOT NULL) > 0
  THEN corr(CAST(recency_days AS DOUBLE), CAST(unique_products AS DOUBLE)) END AS r FROM prof
UNION ALL
SELECT 'recency_days' AS a, 'avg_days_between_orders' AS b, CASE WHEN count(*) FILTER (WHERE recency_days IS NOT NULL AND avg_days_between_orders IS NOT NULL) >= 2
  AND stddev_samp(CAST(recency_days AS DOUBLE)) FILTER (WHERE recency_days IS NOT NULL AND avg_days_between_orders IS NOT NULL) > 0
  AND stddev_samp(CAST(avg_days_between_orders AS DOUBLE)) FILTER (WHERE recency_days IS NOT NULL AND avg_days_between_orders IS NOT NULL) > 0
  THEN corr(CAST(recency_days AS DOUBLE), CAST(avg_days_between_orders AS DOUBLE)) END AS r FROM prof
UNION ALL
SELECT 'frequency' AS a, 'monetary' AS b, CASE WHEN count(*) FILTER (WHERE frequency IS NOT NULL AND monetary IS NOT NULL) >= 2
  AND stddev_samp(CAST(frequency AS DOUBLE)) FILTER (WHERE frequency IS NOT NULL AND monetary IS NOT NULL) > 0
  AND stddev_samp(CAST(monetary AS DOUBLE)) FILTER (WHERE frequency IS NOT NULL AND monetary IS NOT NULL) > 0
  THEN corr(CAST(frequency AS DOUBLE), CAST(monetary AS DOUBLE)) END AS r FROM prof
UNION ALL
SELECT 'frequency' AS a, 'avg_order_value_lifetime' AS b, CASE WHEN count(*) FILTER (WHERE frequency IS NOT NULL AND avg_order_value_lifetime IS NOT NULL) >= 2
  AND stddev_samp(CAST(frequency AS DOUBLE)) FILTER (WHERE frequency IS NOT NULL AND avg_order_value_lifetime IS NOT NULL) > 0
  AND stddev_samp(CAST(avg_order_value_lifetime AS DOUBLE)) FILTER (WHERE frequency IS NOT NULL AND avg_order_value_lifetime IS NOT NULL) > 0
  THEN corr(CAST(frequency AS DOUBLE), CAST(avg_order_value_lifetime AS DOUBLE)) END AS r FROM prof
UNION ALL
SELECT 'frequency' AS a, 'avg_order_value_last_3m' AS b, CASE WHEN count(*) FILTER (WHERE frequency IS NOT NULL AND avg_order_value_last_3m IS NOT NULL) >= 2
  AND stddev_samp(CAST(frequency AS DOUBLE)) FILTER (WHERE frequency IS NOT NULL AND avg_order_value_last_3m IS NOT NULL) > 0
  AND stddev_samp(CAST(avg_order_value_last_3m AS DOUBLE)) FILTER (WHERE frequency IS NOT NULL AND avg_order_value_last_3m IS NOT NULL) > 0
  THEN corr(CAST(frequency AS DOUBLE), CAST(avg_order_value_last_3m AS DOUBLE)) END AS r FROM prof
UNION ALL
SELECT 'frequency' AS a, 'trend_ratio' AS b, CASE WHEN count(*) FILTER (WHERE frequency IS NOT NULL AND trend_ratio IS NOT NULL) >= 2
  AND stddev_samp(CAST(frequency AS DOUBLE)) FILTER (WHERE frequency IS NOT NULL AND trend_ratio IS NOT NULL) > 0
  AND stddev_samp(CAST(trend_ratio AS DOUBLE)) FILTER (WHERE frequency IS NOT NULL AND trend_ratio IS NOT NULL) > 0
  THEN corr(CAST(frequency AS DOUBLE), CAST(trend_ratio AS DOUBLE)) END AS r FROM prof
UNION ALL
SELECT 'frequency' AS a, 'orders_last_3m' AS b, CASE WHEN count(*) FILTER (WHERE frequency IS NOT NULL AND orders_last_3m IS NOT NULL) >= 2
  AND stddev_samp(CAST(frequency AS DOUBLE)) FILTER (WHERE frequency IS NOT NULL AND orders_last_3m IS NOT NULL) > 0
  AND stddev_samp(CAST(orders_last_3m AS DOUBLE)) FILTER (WHERE frequency IS NOT NULL AND orders_last_3m IS NOT NULL) > 0
  THEN corr(CAST(frequency AS DOUBLE), CAST(orders_last_3m AS DOUBLE)) END AS r FROM prof
UNION ALL
SELECT 'frequency' AS a, 'orders_first_3m' AS b, CASE WHEN count(*) FILTER (WHERE frequency IS NOT NULL AND orders_first_3m IS NOT NULL) >= 2
  AND stddev_samp(CAST(frequency AS DOUBLE)) FILTER (WHERE frequency IS NOT NULL AND orders_first_3m IS NOT NULL) > 0
  AND stddev_samp(CAST(orders_first_3m AS DOUBLE)) FILTER (WHERE frequency IS NOT NULL AND orders_first_3m IS NOT NULL) > 0
  THEN corr(CAST(frequency AS DOUBLE), CAST(orders_first_3m AS DOUBLE)) END AS r FROM prof
UNION ALL
SELECT 'frequency' AS a, 'cancel_rate' AS b, CASE WHEN count(*) FILTER (WHERE frequency IS NOT NULL AND cancel_rate IS NOT NULL) >= 2
  AND stddev_samp(CAST(frequency AS DOUBLE)) FILTER (WHERE frequency IS NOT NULL AND cancel_rate IS NOT NULL) > 0
  AND stddev_samp(CAST(cancel_rate AS DOUBLE)) FILTER (WHERE frequency IS NOT NULL AND cancel_rate IS NOT NULL) > 0
  THEN corr(CAST(frequency AS DOUBLE), CAST(cancel_rate AS DOUBLE)) END AS r FROM prof
UNION ALL
SELECT 'frequency' AS a, 'return_rate' AS b, CASE WHEN count(*) FILTER (WHERE frequency IS NOT NULL AND return_rate IS NOT NULL) >= 2
  AND stddev_samp(CAST(frequency AS DOUBLE)) FILTER (WHERE frequency IS NOT NULL AND return_rate IS NOT NULL) > 0
  AND stddev_samp(CAST(return_rate AS DOUBLE)) FILTER (WHERE frequency IS NOT NULL AND return_rate IS NOT NULL) > 0
  THEN corr(CAST(frequency AS DOUBLE), CAST(return_rate AS DOUBLE)) END AS r FROM prof
UNION ALL
SELECT 'frequency' AS a, 'unique_categories' AS b, CASE WHEN count(*) FILTER (WHERE frequency IS NOT NULL AND unique_categories IS NOT NULL) >= 2
  AND stddev_samp(CAST(frequency AS DOUBLE)) FILTER (WHERE frequency IS NOT NULL AND unique_categories IS NOT NULL) > 0
  AND stddev_samp(CAST(unique_categories AS DOUBLE)) FILTER (WHERE frequency IS NOT NULL AND unique_categories IS NOT NULL) > 0
  THEN corr(CAST(frequency AS DOUBLE), CAST(unique_categories AS DOUBLE)) END AS r FROM prof
UNION ALL
SELECT 'frequency' AS a, 'avg_items_per_order' AS b, CASE WHEN count(*) FILTER (WHERE frequency IS NOT NULL AND avg_items_per_order IS NOT NULL) >= 2
  AND stddev_samp(CAST(frequency AS DOUBLE)) FILTER (WHERE frequency IS NOT NULL AND avg_items_per_order IS NOT NULL) > 0
  AND stddev_samp(CAST(avg_items_per_order AS DOUBLE)) FILTER (WHERE frequency IS NOT NULL AND avg_items_per_order IS NOT NULL) > 0
  THEN corr(CAST(frequency AS DOUBLE), CAST(avg_items_per_order AS DOUBLE)) END AS r FROM prof
UNION ALL
SELECT 'frequency' AS a, 'unique_products' AS b, CASE WHEN count(*) FILTER (WHERE frequency IS NOT NULL AND unique_products IS NOT NULL) >= 2
  AND stddev_samp(CAST(frequency AS DOUBLE)) FILTER (WHERE frequency IS NOT NULL AND unique_products IS NOT NULL) > 0
  AND stddev_samp(CAST(unique_products AS DOUBLE)) FILTER (WHERE frequency IS NOT NULL AND unique_products IS NOT NULL) > 0
  THEN corr(CAST(frequency AS DOUBLE), CAST(unique_products AS DOUBLE)) END AS r FROM prof
UNION ALL
SELECT 'frequency' AS a, 'avg_days_between_orders' AS b, CASE WHEN count(*) FILTER (WHERE frequency IS NOT NULL AND avg_days_between_orders IS NOT NULL) >= 2
  AND stddev_samp(CAST(frequency AS DOUBLE)) FILTER (WHERE frequency IS NOT NULL AND avg_days_between_orders IS NOT NULL) > 0
  AND stddev_samp(CAST(avg_days_between_orders AS DOUBLE)) FILTER (WHERE frequency IS NOT NULL AND avg_days_between_orders IS NOT NULL) > 0
  THEN corr(CAST(frequency AS DOUBLE), CAST(avg_days_between_orders AS DOUBLE)) END AS r FROM prof
UNION ALL
SELECT 'monetary' AS a, 'avg_order_value_lifetime' AS b, CASE WHEN count(*) FILTER (WHERE monetary IS NOT NULL AND avg_order_value_lifetime IS NOT NULL) >= 2
  AND stddev_samp(CAST(monetary AS DOUBLE)) FILTER (WHERE monetary IS NOT NULL AND avg_order_value_lifetime IS NOT NULL) > 0
  AND stddev_samp(CAST(avg_order_value_lifetime AS DOUBLE)) FILTER (WHERE monetary IS NOT NULL AND avg_order_value_lifetime IS NOT NULL) > 0
  THEN corr(CAST(monetary AS DOUBLE), CAST(avg_order_value_lifetime AS DOUBLE)) END AS r FROM prof
UNION ALL
SELECT 'monetary' AS a, 'avg_order_value_last_3m' AS b, CASE WHEN count(*) FILTER (WHERE monetary IS NOT NULL AND avg_order_value_last_3m IS NOT NULL) >= 2
  AND stddev_samp(CAST(monetary AS DOUBLE)) FILTER (WHERE monetary IS NOT NULL AND avg_order_value_last_3m IS NOT NULL) > 0
  AND stddev_samp(CAST(avg_order_value_last_3m AS DOUBLE)) FILTER (WHERE monetary IS NOT NULL AND avg_order_value_last_3m IS NOT NULL) > 0
  THEN corr(CAST(monetary AS DOUBLE), CAST(avg_order_value_last_3m AS DOUBLE)) END AS r FROM prof
UNION ALL
SELECT 'monetary' AS a, 'trend_ratio' AS b, CASE WHEN count(*) FILTER (WHERE monetary IS NOT NULL AND trend_ratio IS NOT NULL) >= 2
  AND stddev_samp(CAST(monetary AS DOUBLE)) FILTER (WHERE monetary IS NOT NULL AND trend_ratio IS NOT NULL) > 0
  AND stddev_samp(CAST(trend_ratio AS DOUBLE)) FILTER (WHERE monetary IS NOT NULL AND trend_ratio IS NOT NULL) > 0
  THEN corr(CAST(monetary AS DOUBLE), CAST(trend_ratio AS DOUBLE)) END AS r FROM prof
UNION ALL
SELECT 'monetary' AS a, 'orders_last_3m' AS b, CASE WHEN count(*) FILTER (WHERE monetary IS NOT NULL AND orders_last_3m IS NOT NULL) >= 2
  AND stddev_samp(CAST(monetary AS DOUBLE)) FILTER (WHERE monetary IS NOT NULL AND orders_last_3m IS NOT NULL) > 0
  AND stddev_samp(CAST(orders_last_3m AS DOUBLE)) FILTER (WHERE monetary IS NOT NULL AND orders_last_3m IS NOT NULL) > 0
  THEN corr(CAST(monetary AS DOUBLE), CAST(orders_last_3m AS DOUBLE)) END AS r FROM prof
UNION ALL
SELECT 'monetary' AS a, 'orders_first_3m' AS b, CASE WHEN count(*) FILTER (WHERE monetary IS NOT NULL AND orders_first_3m IS NOT NULL) >= 2
  AND stddev_samp(CAST(monetary AS DOUBLE)) FILTER (WHERE monetary IS NOT NULL AND orders_first_3m IS NOT NULL) > 0
  AND stddev_samp(CAST(orders_first_3m AS DOUBLE)) FILTER (WHERE monetary IS NOT NULL AND orders_first_3m IS NOT NULL) > 0
  THEN corr(CAST(monetary AS DOUBLE), CAST(orders_first_3m AS DOUBLE)) END AS r FROM prof
UNION ALL
SELECT 'monetary' AS a, 'cancel_rate' AS b, CASE WHEN count(*) FILTER (WHERE monetary IS NOT NULL AND cancel_rate IS NOT NULL) >= 2
  AND stddev_samp(CAST(monetary AS DOUBLE)) FILTER (WHERE monetary IS NOT NULL AND cancel_rate IS NOT NULL) > 0
  AND stddev_samp(CAST(cancel_rate AS DOUBLE)) FILTER (WHERE monetary IS NOT NULL AND cancel_rate IS NOT NULL) > 0
  THEN corr(CAST(monetary AS DOUBLE), CAST(cancel_rate AS DOUBLE)) END AS r FROM prof
UNION ALL
SELECT 'monetary' AS a, 'return_rate' AS b, CASE WHEN count(*) FILTER (WHERE monetary IS NOT NULL AND return_rate IS NOT NULL) >= 2
  AND stddev_samp(CAST(monetary AS DOUBLE)) FILTER (WHERE monetary IS NOT NULL AND return_rate IS NOT NULL) > 0
  AND stddev_samp(CAST(return_rate AS DOUBLE)) FILTER (WHERE monetary IS NOT NULL AND return_rate IS NOT NULL) > 0
  THEN corr(CAST(monetary AS DOUBLE), CAST(return_rate AS DOUBLE)) END AS r FROM prof
UNION ALL
SELECT 'monetary' AS a, 'unique_categories' AS b, CASE WHEN count(*) FILTER (WHERE monetary IS NOT NULL AND unique_categories IS NOT NULL) >= 2
  AND stddev_samp(CAST(monetary AS DOUBLE)) FILTER (WHERE monetary IS NOT NULL AND unique_categories IS NOT NULL) > 0
  AND stddev_samp(CAST(unique_categories AS DOUBLE)) FILTER (WHERE monetary IS NOT NULL AND unique_categories IS NOT NULL) > 0
  THEN corr(CAST(monetary AS DOUBLE), CAST(unique_categories AS DOUBLE)) END AS r FROM prof
UNION ALL
SELECT 'monetary' AS a, 'avg_items_per_order' AS b, CASE WHEN count(*) FILTER (WHERE monetary IS NOT NULL AND avg_items_per_order IS NOT NULL) >= 2
  AND stddev_samp(CAST(monetary AS DOUBLE)) FILTER (WHERE monetary IS NOT NULL AND avg_items_per_order IS NOT NULL) > 0
  AND stddev_samp(CAST(avg_items_per_order AS DOUBLE)) FILTER (WHERE monetary IS NOT NULL AND avg_items_per_order IS NOT NULL) > 0
  THEN corr(CAST(monetary AS DOUBLE), CAST(avg_items_per_order AS DOUBLE)) END AS r FROM prof
UNION ALL
SELECT 'monetary' AS a, 'unique_products' AS b, CASE WHEN count(*) FILTER (WHERE monetary IS NOT NULL AND unique_products IS NOT NULL) >= 2
  AND stddev_samp(CAST(monetary AS DOUBLE)) FILTER (WHERE monetary IS NOT NULL AND unique_products IS NOT NULL) > 0
  AND stddev_samp(CAST(unique_products AS DOUBLE)) FILTER (WHERE monetary IS NOT NULL AND unique_products IS NOT NULL) > 0
  THEN corr(CAST(monetary AS DOUBLE), CAST(unique_products AS DOUBLE)) END AS r FROM prof
UNION ALL
SELECT 'monetary' AS a, 'avg_days_between_orders' AS b, CASE WHEN count(*) FILTER (WHERE monetary IS NOT NULL AND avg_days_between_orders IS NOT NULL) >= 2
  AND stddev_samp(CAST(monetary AS DOUBLE)) FILTER (WHERE monetary IS NOT NULL AND avg_days_between_orders IS NOT NULL) > 0
  AND stddev_samp(CAST(avg_days_between_orders AS DOUBLE)) FILTER (WHERE monetary IS NOT NULL AND avg_days_between_orders IS NOT NULL) > 0
  THEN corr(CAST(monetary AS DOUBLE), CAST(avg_days_between_orders AS DOUBLE)) END AS r FROM prof
UNION ALL
SELECT 'avg_order_value_lifetime' AS a, 'avg_order_value_last_3m' AS b, CASE WHEN count(*) FILTER (WHERE avg_order_value_lifetime IS NOT NULL AND avg_order_value_last_3m IS NOT NULL) >= 2
  AND stddev_samp(CAST(avg_order_value_lifetime AS DOUBLE)) FILTER (WHERE avg_order_value_lifetime IS NOT NULL AND avg_order_value_last_3m IS NOT NULL) > 0
  AND stddev_samp(CAST(avg_order_value_last_3m AS DOUBLE)) FILTER (WHERE avg_order_value_lifetime IS NOT NULL AND avg_order_value_last_3m IS NOT NULL) > 0
  THEN corr(CAST(avg_order_value_lifetime AS DOUBLE), CAST(avg_order_value_last_3m AS DOUBLE)) END AS r FROM prof
UNION ALL
SELECT 'avg_order_value_lifetime' AS a, 'trend_ratio' AS b, CASE WHEN count(*) FILTER (WHERE avg_order_value_lifetime IS NOT NULL AND trend_ratio IS NOT NULL) >= 2
  AND stddev_samp(CAST(avg_order_value_lifetime AS DOUBLE)) FILTER (WHERE avg_order_value_lifetime IS NOT NULL AND trend_ratio IS NOT NULL) > 0
  AND stddev_samp(CAST(trend_ratio AS DOUBLE)) FILTER (WHERE avg_order_value_lifetime IS NOT NULL AND trend_ratio IS NOT NULL) > 0
  THEN corr(CAST(avg_order_value_lifetime AS DOUBLE), CAST(trend_ratio AS DOUBLE)) END AS r FROM prof
UNION ALL
SELECT 'avg_order_value_lifetime' AS a, 'orders_last_3m' AS b, CASE WHEN count(*) FILTER (WHERE avg_order_value_lifetime IS NOT NULL AND orders_last_3m IS NOT NULL) >= 2
  AND stddev_samp(CAST(avg_order_value_lifetime AS DOUBLE)) FILTER (WHERE avg_order_value_lifetime IS NOT NULL AND orders_last_3m IS NOT NULL) > 0
  AND stddev_samp(CAST(orders_last_3m AS DOUBLE)) FILTER (WHERE avg_order_value_lifetime IS NOT NULL AND orders_last_3m IS NOT NULL) > 0
  THEN corr(CAST(avg_order_value_lifetime AS DOUBLE), CAST(orders_last_3m AS DOUBLE)) END AS r FROM prof
UNION ALL
SELECT 'avg_order_value_lifetime' AS a, 'orders_first_3m' AS b, CASE WHEN count(*) FILTER (WHERE avg_order_value_lifetime IS NOT NULL AND orders_first_3m IS NOT NULL) >= 2
  AND stddev_samp(CAST(avg_order_value_lifetime AS DOUBLE)) FILTER (WHERE avg_order_value_lifetime IS NOT NULL AND orders_first_3m IS NOT NULL) > 0
  AND stddev_samp(CAST(orders_first_3m AS DOUBLE)) FILTER (WHERE avg_order_value_lifetime IS NOT NULL AND orders_first_3m IS NOT NULL) > 0
  THEN corr(CAST(avg_order_value_lifetime AS DOUBLE), CAST(orders_first_3m AS DOUBLE)) END AS r FROM prof
UNION ALL
SELECT 'avg_order_value_lifetime' AS a, 'cancel_rate' AS b, CASE WHEN count(*) FILTER (WHERE avg_order_value_lifetime IS NOT NULL AND cancel_rate IS NOT NULL) >= 2
  AND stddev_samp(CAST(avg_order_value_lifetime AS DOUBLE)) FILTER (WHERE avg_order_value_lifetime IS NOT NULL AND cancel_rate IS NOT NULL) > 0
  AND stddev_samp(CAST(cancel_rate AS DOUBLE)) FILTER (WHERE avg_order_value_lifetime IS NOT NULL AND cancel_rate IS NOT NULL) > 0
  THEN corr(CAST(avg_order_value_lifetime AS DOUBLE), CAST(cancel_rate AS DOUBLE)) END AS r FROM prof
UNION ALL
SELECT 'avg_order_value_lifetime' AS a, 'return_rate' AS b, CASE WHEN count(*) FILTER (WHERE avg_order_value_lifetime IS NOT NULL AND return_rate IS NOT NULL) >= 2
  AND stddev_samp(CAST(avg_order_value_lifetime AS DOUBLE)) FILTER (WHERE avg_order_value_lifetime IS NOT NULL AND return_rate IS NOT NULL) > 0
  AND stddev_samp(CAST(return_rate AS DOUBLE)) FILTER (WHERE avg_order_value_lifetime IS NOT NULL AND return_rate IS NOT NULL) > 0
  THEN corr(CAST(avg_order_value_lifetime AS DOUBLE), CAST(return_rate AS DOUBLE)) END AS r FROM prof
UNION ALL
SELECT 'avg_order_value_lifetime' AS a, 'unique_categories' AS b, CASE WHEN count(*) FILTER (WHERE avg_order_value_lifetime IS NOT NULL AND unique_categories IS NOT NULL) >= 2
  AND stddev_samp(CAST(avg_order_value_lifetime AS DOUBLE)) FILTER (WHERE avg_order_value_lifetime IS NOT NULL AND unique_categories IS NOT NULL) > 0
  AND stddev_samp(CAST(unique_categories AS DOUBLE)) FILTER (WHERE avg_order_value_lifetime IS NOT NULL AND unique_categories IS NOT NULL) > 0
  THEN corr(CAST(avg_order_value_lifetime AS DOUBLE), CAST(unique_categories AS DOUBLE)) END AS r FROM prof
UNION ALL
SELECT 'avg_order_value_lifetime' AS a, 'avg_items_per_order' AS b, CASE WHEN count(*) FILTER (WHERE avg_order_value_lifetime IS NOT NULL AND avg_items_per_order IS NOT NULL) >= 2
  AND stddev_samp(CAST(avg_order_value_lifetime AS DOUBLE)) FILTER (WHERE avg_order_value_lifetime IS NOT NULL AND avg_items_per_order IS NOT NULL) > 0
  AND stddev_samp(CAST(avg_items_per_order AS DOUBLE)) FILTER (WHERE avg_order_value_lifetime IS NOT NULL AND avg_items_per_order IS NOT NULL) > 0
  THEN corr(CAST(avg_order_value_lifetime AS DOUBLE), CAST(avg_items_per_order AS DOUBLE)) END AS r FROM prof
UNION ALL
SELECT 'avg_order_value_lifetime' AS a, 'unique_products' AS b, CASE WHEN count(*) FILTER (WHERE avg_order_value_lifetime IS NOT NULL AND unique_products IS NOT NULL) >= 2
  AND stddev_samp(CAST(avg_order_value_lifetime AS DOUBLE)) FILTER (WHERE avg_order_value_lifetime IS NOT NULL AND unique_products IS NOT NULL) > 0
  AND stddev_samp(CAST(unique_products AS DOUBLE)) FILTER (WHERE avg_order_value_lifetime IS NOT NULL AND unique_products IS NOT NULL) > 0
  THEN corr(CAST(avg_order_value_lifetime AS DOUBLE), CAST(unique_products AS DOUBLE)) END AS r FROM prof
UNION ALL
SELECT 'avg_order_value_lifetime' AS a, 'avg_days_between_orders' AS b, CASE WHEN count(*) FILTER (WHERE avg_order_value_lifetime IS NOT NULL AND avg_days_between_orders IS NOT NULL) >= 2
  AND stddev_samp(CAST(avg_order_value_lifetime AS DOUBLE)) FILTER (WHERE avg_order_value_lifetime IS NOT NULL AND avg_days_between_orders IS NOT NULL) > 0
  AND stddev_samp(CAST(avg_days_between_orders AS DOUBLE)) FILTER (WHERE avg_order_value_lifetime IS NOT NULL AND avg_days_between_orders IS NOT NULL) > 0
  THEN corr(CAST(avg_order_value_lifetime AS DOUBLE), CAST(avg_days_between_orders AS DOUBLE)) END AS r FROM prof
UNION ALL
SELECT 'avg_order_value_last_3m' AS a, 'trend_ratio' AS b, CASE WHEN count(*) FILTER (WHERE avg_order_value_last_3m IS NOT NULL AND trend_ratio IS NOT NULL) >= 2
  AND stddev_samp(CAST(avg_order_value_last_3m AS DOUBLE)) FILTER (WHERE avg_order_value_last_3m IS NOT NULL AND trend_ratio IS NOT NULL) > 0
  AND stddev_samp(CAST(trend_ratio AS DOUBLE)) FILTER (WHERE avg_order_value_last_3m IS NOT NULL AND trend_ratio IS NOT NULL) > 0
  THEN corr(CAST(avg_order_value_last_3m AS DOUBLE), CAST(trend_ratio AS DOUBLE)) END AS r FROM prof
UNION ALL
SELECT 'avg_order_value_last_3m' AS a, 'orders_last_3m' AS b, CASE WHEN count(*) FILTER (WHERE avg_order_value_last_3m IS NOT NULL AND orders_last_3m IS NOT NULL) >= 2
  AND stddev_samp(CAST(avg_order_value_last_3m AS DOUBLE)) FILTER (WHERE avg_order_value_last_3m IS NOT NULL AND orders_last_3m IS NOT NULL) > 0
  AND stddev_samp(CAST(orders_last_3m AS DOUBLE)) FILTER (WHERE avg_order_value_last_3m IS NOT NULL AND orders_last_3m IS NOT NULL) > 0
  THEN corr(CAST(avg_order_value_last_3m AS DOUBLE), CAST(orders_last_3m AS DOUBLE)) END AS r FROM prof
UNION ALL
SELECT 'avg_order_value_last_3m' AS a, 'orders_first_3m' AS b, CASE WHEN count(*) FILTER (WHERE avg_order_value_last_3m IS NOT NULL AND orders_first_3m IS NOT NULL) >= 2
  AND stddev_samp(CAST(avg_order_value_last_3m AS DOUBLE)) FILTER (WHERE avg_order_value_last_3m IS NOT NULL AND orders_first_3m IS NOT NULL) > 0
  AND stddev_samp(CAST(orders_first_3m AS DOUBLE)) FILTER (WHERE avg_order_value_last_3m IS NOT NULL AND orders_first_3m IS NOT NULL) > 0
  THEN corr(CAST(avg_order_value_last_3m AS DOUBLE), CAST(orders_first_3m AS DOUBLE)) END AS r FROM prof
UNION ALL
SELECT 'avg_order_value_last_3m' AS a, 'cancel_rate' AS b, CASE WHEN count(*) FILTER (WHERE avg_order_value_last_3m IS NOT NULL AND cancel_rate IS NOT NULL) >= 2
  AND stddev_samp(CAST(avg_order_value_last_3m AS DOUBLE)) FILTER (WHERE avg_order_value_last_3m IS NOT NULL AND cancel_rate IS NOT NULL) > 0
  AND stddev_samp(CAST(cancel_rate AS DOUBLE)) FILTER (WHERE avg_order_value_last_3m IS NOT NULL AND cancel_rate IS NOT NULL) > 0
  THEN corr(CAST(avg_order_value_last_3m AS DOUBLE), CAST(cancel_rate AS DOUBLE)) END AS r FROM prof
UNION ALL
SELECT 'avg_order_value_last_3m' AS a, 'return_rate' AS b, CASE WHEN count(*) FILTER (WHERE avg_order_value_last_3m IS NOT NULL AND return_rate IS NOT NULL) >= 2
  AND stddev_samp(CAST(avg_order_value_last_3m AS DOUBLE)) FILTER (WHERE avg_order_value_last_3m IS NOT NULL AND return_rate IS NOT NULL) > 0
  AND stddev_samp(CAST(return_rate AS DOUBLE)) FILTER (WHERE avg_order_value_last_3m IS NOT NULL AND return_rate IS NOT NULL) > 0
  THEN corr(CAST(avg_order_value_last_3m AS DOUBLE), CAST(return_rate AS DOUBLE)) END AS r FROM prof
UNION ALL
SELECT 'avg_order_value_last_3m' AS a, 'unique_categories' AS b, CASE WHEN count(*) FILTER (WHERE avg_order_value_last_3m IS NOT NULL AND unique_categories IS NOT NULL) >= 2
  AND stddev_samp(CAST(avg_order_value_last_3m AS DOUBLE)) FILTER (WHERE avg_order_value_last_3m IS NOT NULL AND unique_categories IS NOT NULL) > 0
  AND stddev_samp(CAST(unique_categories AS DOUBLE)) FILTER (WHERE avg_order_value_last_3m IS NOT NULL AND unique_categories IS NOT NULL) > 0
  THEN corr(CAST(avg_order_value_last_3m AS DOUBLE), CAST(unique_categories AS DOUBLE)) END AS r FROM prof
UNION ALL
SELECT 'avg_order_value_last_3m' AS a, 'avg_items_per_order' AS b, CASE WHEN count(*) FILTER (WHERE avg_order_value_last_3m IS NOT NULL AND avg_items_per_order IS NOT NULL) >= 2
  AND stddev_samp(CAST(avg_order_value_last_3m AS DOUBLE)) FILTER (WHERE avg_order_value_last_3m IS NOT NULL AND avg_items_per_order IS NOT NULL) > 0
  AND stddev_samp(CAST(avg_items_per_order AS DOUBLE)) FILTER (WHERE avg_order_value_last_3m IS NOT NULL AND avg_items_per_order IS NOT NULL) > 0
  THEN corr(CAST(avg_order_value_last_3m AS DOUBLE), CAST(avg_items_per_order AS DOUBLE)) END AS r FROM prof
UNION ALL
SELECT 'avg_order_value_last_3m' AS a, 'unique_products' AS b, CASE WHEN count(*) FILTER (WHERE avg_order_value_last_3m IS NOT NULL AND unique_products IS NOT NULL) >= 2
  AND stddev_samp(CAST(avg_order_value_last_3m AS DOUBLE)) FILTER (WHERE avg_order_value_last_3m IS NOT NULL AND unique_products IS NOT NULL) > 0
  AND stddev_samp(CAST(unique_products AS DOUBLE)) FILTER (WHERE avg_order_value_last_3m IS NOT NULL AND unique_products IS NOT NULL) > 0
  THEN corr(CAST(avg_order_value_last_3m AS DOUBLE), CAST(unique_products AS DOUBLE)) END AS r FROM prof
UNION ALL
SELECT 'avg_order_value_last_3m' AS a, 'avg_days_between_orders' AS b, CASE WHEN count(*) FILTER (WHERE avg_order_value_last_3m IS NOT NULL AND avg_days_between_orders IS NOT NULL) >= 2
  AND stddev_samp(CAST(avg_order_value_last_3m AS DOUBLE)) FILTER (WHERE avg_order_value_last_3m IS NOT NULL AND avg_days_between_orders IS NOT NULL) > 0
  AND stddev_samp(CAST(avg_days_between_orders AS DOUBLE)) FILTER (WHERE avg_order_value_last_3m IS NOT NULL AND avg_days_between_orders IS NOT NULL) > 0
  THEN corr(CAST(avg_order_value_last_3m AS DOUBLE), CAST(avg_days_between_orders AS DOUBLE)) END AS r FROM prof
UNION ALL
SELECT 'trend_ratio' AS a, 'orders_last_3m' AS b, CASE WHEN count(*) FILTER (WHERE trend_ratio IS NOT NULL AND orders_last_3m IS NOT NULL) >= 2
  AND stddev_samp(CAST(trend_ratio AS DOUBLE)) FILTER (WHERE trend_ratio IS NOT NULL AND orders_last_3m IS NOT NULL) > 0
  AND stddev_samp(CAST(orders_last_3m AS DOUBLE)) FILTER (WHERE trend_ratio IS NOT NULL AND orders_last_3m IS NOT NULL) > 0
  THEN corr(CAST(trend_ratio AS DOUBLE), CAST(orders_last_3m AS DOUBLE)) END AS r FROM prof
UNION ALL
SELECT 'trend_ratio' AS a, 'orders_first_3m' AS b, CASE WHEN count(*) FILTER (WHERE trend_ratio IS NOT NULL AND orders_first_3m IS NOT NULL) >= 2
  AND stddev_samp(CAST(trend_ratio AS DOUBLE)) FILTER (WHERE trend_ratio IS NOT NULL AND orders_first_3m IS NOT NULL) > 0
  AND stddev_samp(CAST(orders_first_3m AS DOUBLE)) FILTER (WHERE trend_ratio IS NOT NULL AND orders_first_3m IS NOT NULL) > 0
  THEN corr(CAST(trend_ratio AS DOUBLE), CAST(orders_first_3m AS DOUBLE)) END AS r FROM prof
UNION ALL
SELECT 'trend_ratio' AS a, 'cancel_rate' AS b, CASE WHEN count(*) FILTER (WHERE trend_ratio IS NOT NULL AND cancel_rate IS NOT NULL) >= 2
  AND stddev_samp(CAST(trend_ratio AS DOUBLE)) FILTER (WHERE trend_ratio IS NOT NULL AND cancel_rate IS NOT NULL) > 0
  AND stddev_samp(CAST(cancel_rate AS DOUBLE)) FILTER (WHERE trend_ratio IS NOT NULL AND cancel_rate IS NOT NULL) > 0
  THEN corr(CAST(trend_ratio AS DOUBLE), CAST(cancel_rate AS DOUBLE)) END AS r FROM prof
UNION ALL
SELECT 'trend_ratio' AS a, 'return_rate' AS b, CASE WHEN count(*) FILTER (WHERE trend_ratio IS NOT NULL AND return_rate IS NOT NULL) >= 2
  AND stddev_samp(CAST(trend_ratio AS DOUBLE)) FILTER (WHERE trend_ratio IS NOT NULL AND return_rate IS NOT NULL) > 0
  AND stddev_samp(CAST(return_rate AS DOUBLE)) FILTER (WHERE trend_ratio IS NOT NULL AND return_rate IS NOT NULL) > 0
  THEN corr(CAST(trend_ratio AS DOUBLE), CAST(return_rate AS DOUBLE)) END AS r FROM prof
UNION ALL
SELECT 'trend_ratio' AS a, 'unique_categories' AS b, CASE WHEN count(*) FILTER (WHERE trend_ratio IS NOT NULL AND unique_categories IS NOT NULL) >= 2
  AND stddev_samp(CAST(trend_ratio AS DOUBLE)) FILTER (WHERE trend_ratio IS NOT NULL AND unique_categories IS NOT NULL) > 0
  AND stddev_samp(CAST(unique_categories AS DOUBLE)) FILTER (WHERE trend_ratio IS NOT NULL AND unique_categories IS NOT NULL) > 0
  THEN corr(CAST(trend_ratio AS DOUBLE), CAST(unique_categories AS DOUBLE)) END AS r FROM prof
UNION ALL
SELECT 'trend_ratio' AS a, 'avg_items_per_order' AS b, CASE WHEN count(*) FILTER (WHERE trend_ratio IS NOT NULL AND avg_items_per_order IS NOT NULL) >= 2
  AND stddev_samp(CAST(trend_ratio AS DOUBLE)) FILTER (WHERE trend_ratio IS NOT NULL AND avg_items_per_order IS NOT NULL) > 0
  AND stddev_samp(CAST(avg_items_per_order AS DOUBLE)) FILTER (WHERE trend_ratio IS NOT NULL AND avg_items_per_order IS NOT NULL) > 0
  THEN corr(CAST(trend_ratio AS DOUBLE), CAST(avg_items_per_order AS DOUBLE)) END AS r FROM prof
UNION ALL
SELECT 'trend_ratio' AS a, 'unique_products' AS b, CASE WHEN count(*) FILTER (WHERE trend_ratio IS NOT NULL AND unique_products IS NOT NULL) >= 2
  AND stddev_samp(CAST(trend_ratio AS DOUBLE)) FILTER (WHERE trend_ratio IS NOT NULL AND unique_products IS NOT NULL) > 0
  AND stddev_samp(CAST(unique_products AS DOUBLE)) FILTER (WHERE trend_ratio IS NOT NULL AND unique_products IS NOT NULL) > 0
  THEN corr(CAST(trend_ratio AS DOUBLE), CAST(unique_products AS DOUBLE)) END AS r FROM prof
UNION ALL
SELECT 'trend_ratio' AS a, 'avg_days_between_orders' AS b, CASE WHEN count(*) FILTER (WHERE trend_ratio IS NOT NULL AND avg_days_between_orders IS NOT NULL) >= 2
  AND stddev_samp(CAST(trend_ratio AS DOUBLE)) FILTER (WHERE trend_ratio IS NOT NULL AND avg_days_between_orders IS NOT NULL) > 0
  AND stddev_samp(CAST(avg_days_between_orders AS DOUBLE)) FILTER (WHERE trend_ratio IS NOT NULL AND avg_days_between_orders IS NOT NULL) > 0
  THEN corr(CAST(trend_ratio AS DOUBLE), CAST(avg_days_between_orders AS DOUBLE)) END AS r FROM prof
UNION ALL
SELECT 'orders_last_3m' AS a, 'orders_first_3m' AS b, CASE WHEN count(*) FILTER (WHERE orders_last_3m IS NOT NULL AND orders_first_3m IS NOT NULL) >= 2
  AND stddev_samp(CAST(orders_last_3m AS DOUBLE)) FILTER (WHERE orders_last_3m IS NOT NULL AND orders_first_3m IS NOT NULL) > 0
  AND stddev_samp(CAST(orders_first_3m AS DOUBLE)) FILTER (WHERE orders_last_3m IS NOT NULL AND orders_first_3m IS NOT NULL) > 0
  THEN corr(CAST(orders_last_3m AS DOUBLE), CAST(orders_first_3m AS DOUBLE)) END AS r FROM prof
UNION ALL
SELECT 'orders_last_3m' AS a, 'cancel_rate' AS b, CASE WHEN count(*) FILTER (WHERE orders_last_3m IS NOT NULL AND cancel_rate IS NOT NULL) >= 2
  AND stddev_samp(CAST(orders_last_3m AS DOUBLE)) FILTER (WHERE orders_last_3m IS NOT NULL AND cancel_rate IS NOT NULL) > 0
  AND stddev_samp(CAST(cancel_rate AS DOUBLE)) FILTER (WHERE orders_last_3m IS NOT NULL AND cancel_rate IS NOT NULL) > 0
  THEN corr(CAST(orders_last_3m AS DOUBLE), CAST(cancel_rate AS DOUBLE)) END AS r FROM prof
UNION ALL
SELECT 'orders_last_3m' AS a, 'return_rate' AS b, CASE WHEN count(*) FILTER (WHERE orders_last_3m IS NOT NULL AND return_rate IS NOT NULL) >= 2
  AND stddev_samp(CAST(orders_last_3m AS DOUBLE)) FILTER (WHERE orders_last_3m IS NOT NULL AND return_rate IS NOT NULL) > 0
  AND stddev_samp(CAST(return_rate AS DOUBLE)) FILTER (WHERE orders_last_3m IS NOT NULL AND return_rate IS NOT NULL) > 0
  THEN corr(CAST(orders_last_3m AS DOUBLE), CAST(return_rate AS DOUBLE)) END AS r FROM prof
UNION ALL
SELECT 'orders_last_3m' AS a, 'unique_categories' AS b, CASE WHEN count(*) FILTER (WHERE orders_last_3m IS NOT NULL AND unique_categories IS NOT NULL) >= 2
  AND stddev_samp(CAST(orders_last_3m AS DOUBLE)) FILTER (WHERE orders_last_3m IS NOT NULL AND unique_categories IS NOT NULL) > 0
  AND stddev_samp(CAST(unique_categories AS DOUBLE)) FILTER (WHERE orders_last_3m IS NOT NULL AND unique_categories IS NOT NULL) > 0
  THEN corr(CAST(orders_last_3m AS DOUBLE), CAST(unique_categories AS DOUBLE)) END AS r FROM prof
UNION ALL
SELECT 'orders_last_3m' AS a, 'avg_items_per_order' AS b, CASE WHEN count(*) FILTER (WHERE orders_last_3m IS NOT NULL AND avg_items_per_order IS NOT NULL) >= 2
  AND stddev_samp(CAST(orders_last_3m AS DOUBLE)) FILTER (WHERE orders_last_3m IS NOT NULL AND avg_items_per_order IS NOT NULL) > 0
  AND stddev_samp(CAST(avg_items_per_order AS DOUBLE)) FILTER (WHERE orders_last_3m IS NOT NULL AND avg_items_per_order IS NOT NULL) > 0
  THEN corr(CAST(orders_last_3m AS DOUBLE), CAST(avg_items_per_order AS DOUBLE)) END AS r FROM prof
UNION ALL
SELECT 'orders_last_3m' AS a, 'unique_products' AS b, CASE WHEN count(*) FILTER (WHERE orders_last_3m IS NOT NULL AND unique_products IS NOT NULL) >= 2
  AND stddev_samp(CAST(orders_last_3m AS DOUBLE)) FILTER (WHERE orders_last_3m IS NOT NULL AND unique_products IS NOT NULL) > 0
  AND stddev_samp(CAST(unique_products AS DOUBLE)) FILTER (WHERE orders_last_3m IS NOT NULL AND unique_products IS NOT NULL) > 0
  THEN corr(CAST(orders_last_3m AS DOUBLE), CAST(unique_products AS DOUBLE)) END AS r FROM prof
UNION ALL
SELECT 'orders_last_3m' AS a, 'avg_days_between_orders' AS b, CASE WHEN count(*) FILTER (WHERE orders_last_3m IS NOT NULL AND avg_days_between_orders IS NOT NULL) >= 2
  AND stddev_samp(CAST(orders_last_3m AS DOUBLE)) FILTER (WHERE orders_last_3m IS NOT NULL AND avg_days_between_orders IS NOT NULL) > 0
  AND stddev_samp(CAST(avg_days_between_orders AS DOUBLE)) FILTER (WHERE orders_last_3m IS NOT NULL AND avg_days_between_orders IS NOT NULL) > 0
  THEN corr(CAST(orders_last_3m AS DOUBLE), CAST(avg_days_between_orders AS DOUBLE)) END AS r FROM prof
UNION ALL
SELECT 'orders_first_3m' AS a, 'cancel_rate' AS b, CASE WHEN count(*) FILTER (WHERE orders_first_3m IS NOT NULL AND cancel_rate IS NOT NULL) >= 2
  AND stddev_samp(CAST(orders_first_3m AS DOUBLE)) FILTER (WHERE orders_first_3m IS NOT NULL AND cancel_rate IS NOT NULL) > 0
  AND stddev_samp(CAST(cancel_rate AS DOUBLE)) FILTER (WHERE orders_first_3m IS NOT NULL AND cancel_rate IS NOT NULL) > 0
  THEN corr(CAST(orders_first_3m AS DOUBLE), CAST(cancel_rate AS DOUBLE)) END AS r FROM prof
UNION ALL
SELECT 'orders_first_3m' AS a, 'return_rate' AS b, CASE WHEN count(*) FILTER (WHERE orders_first_3m IS NOT NULL AND return_rate IS NOT NULL) >= 2
  AND stddev_samp(CAST(orders_first_3m AS DOUBLE)) FILTER (WHERE orders_first_3m IS NOT NULL AND return_rate IS NOT NULL) > 0
  AND stddev_samp(CAST(return_rate AS DOUBLE)) FILTER (WHERE orders_first_3m IS NOT NULL AND return_rate IS NOT NULL) > 0
  THEN corr(CAST(orders_first_3m AS DOUBLE), CAST(return_rate AS DOUBLE)) END AS r FROM prof
UNION ALL
SELECT 'orders_first_3m' AS a, 'unique_categories' AS b, CASE WHEN count(*) FILTER (WHERE orders_first_3m IS NOT NULL AND unique_categories IS NOT NULL) >= 2
  AND stddev_samp(CAST(orders_first_3m AS DOUBLE)) FILTER (WHERE orders_first_3m IS NOT NULL AND unique_categories IS NOT NULL) > 0
  AND stddev_samp(CAST(unique_categories AS DOUBLE)) FILTER (WHERE orders_first_3m IS NOT NULL AND unique_categories IS NOT NULL) > 0
  THEN corr(CAST(orders_first_3m AS DOUBLE), CAST(unique_categories AS DOUBLE)) END AS r FROM prof
UNION ALL
SELECT 'orders_first_3m' AS a, 'avg_items_per_order' AS b, CASE WHEN count(*) FILTER (WHERE orders_first_3m IS NOT NULL AND avg_items_per_order IS NOT NULL) >= 2
  AND stddev_samp(CAST(orders_first_3m AS DOUBLE)) FILTER (WHERE orders_first_3m IS NOT NULL AND avg_items_per_order IS NOT NULL) > 0
  AND stddev_samp(CAST(avg_items_per_order AS DOUBLE)) FILTER (WHERE orders_first_3m IS NOT NULL AND avg_items_per_order IS NOT NULL) > 0
  THEN corr(CAST(orders_first_3m AS DOUBLE), CAST(avg_items_per_order AS DOUBLE)) END AS r FROM prof
UNION ALL
SELECT 'orders_first_3m' AS a, 'unique_products' AS b, CASE WHEN count(*) FILTER (WHERE orders_first_3m IS NOT NULL AND unique_products IS NOT NULL) >= 2
  AND stddev_samp(CAST(orders_first_3m AS DOUBLE)) FILTER (WHERE orders_first_3m IS NOT NULL AND unique_products IS NOT NULL) > 0
  AND stddev_samp(CAST(unique_products AS DOUBLE)) FILTER (WHERE orders_first_3m IS NOT NULL AND unique_products IS NOT NULL) > 0
  THEN corr(CAST(orders_first_3m AS DOUBLE), CAST(unique_products AS DOUBLE)) END AS r FROM prof
UNION ALL
SELECT 'orders_first_3m' AS a, 'avg_days_between_orders' AS b, CASE WHEN count(*) FILTER (WHERE orders_first_3m IS NOT NULL AND avg_days_between_orders IS NOT NULL) >= 2
  AND stddev_samp(CAST(orders_first_3m AS DOUBLE)) FILTER (WHERE orders_first_3m IS NOT NULL AND avg_days_between_orders IS NOT NULL) > 0
  AND stddev_samp(CAST(avg_days_between_orders AS DOUBLE)) FILTER (WHERE orders_first_3m IS NOT NULL AND avg_days_between_orders IS NOT NULL) > 0
  THEN corr(CAST(orders_first_3m AS DOUBLE), CAST(avg_days_between_orders AS DOUBLE)) END AS r FROM prof
UNION ALL
SELECT 'cancel_rate' AS a, 'return_rate' AS b, CASE WHEN count(*) FILTER (WHERE cancel_rate IS NOT NULL AND return_rate IS NOT NULL) >= 2
  AND stddev_samp(CAST(cancel_rate AS DOUBLE)) FILTER (WHERE cancel_rate IS NOT NULL AND return_rate IS NOT NULL) > 0
  AND stddev_samp(CAST(return_rate AS DOUBLE)) FILTER (WHERE cancel_rate IS NOT NULL AND return_rate IS NOT NULL) > 0
  THEN corr(CAST(cancel_rate AS DOUBLE), CAST(return_rate AS DOUBLE)) END AS r FROM prof
UNION ALL
SELECT 'cancel_rate' AS a, 'unique_categories' AS b, CASE WHEN count(*) FILTER (WHERE cancel_rate IS NOT NULL AND unique_categories IS NOT NULL) >= 2
  AND stddev_samp(CAST(cancel_rate AS DOUBLE)) FILTER (WHERE cancel_rate IS NOT NULL AND unique_categories IS NOT NULL) > 0
  AND stddev_samp(CAST(unique_categories AS DOUBLE)) FILTER (WHERE cancel_rate IS NOT NULL AND unique_categories IS NOT NULL) > 0
  THEN corr(CAST(cancel_rate AS DOUBLE), CAST(unique_categories AS DOUBLE)) END AS r FROM prof
UNION ALL
SELECT 'cancel_rate' AS a, 'avg_items_per_order' AS b, CASE WHEN count(*) FILTER (WHERE cancel_rate IS NOT NULL AND avg_items_per_order IS NOT NULL) >= 2
  AND stddev_samp(CAST(cancel_rate AS DOUBLE)) FILTER (WHERE cancel_rate IS NOT NULL AND avg_items_per_order IS NOT NULL) > 0
  AND stddev_samp(CAST(avg_items_per_order AS DOUBLE)) FILTER (WHERE cancel_rate IS NOT NULL AND avg_items_per_order IS NOT NULL) > 0
  THEN corr(CAST(cancel_rate AS DOUBLE), CAST(avg_items_per_order AS DOUBLE)) END AS r FROM prof
UNION ALL
SELECT 'cancel_rate' AS a, 'unique_products' AS b, CASE WHEN count(*) FILTER (WHERE cancel_rate IS NOT NULL AND unique_products IS NOT NULL) >= 2
  AND stddev_samp(CAST(cancel_rate AS DOUBLE)) FILTER (WHERE cancel_rate IS NOT NULL AND unique_products IS NOT NULL) > 0
  AND stddev_samp(CAST(unique_products AS DOUBLE)) FILTER (WHERE cancel_rate IS NOT NULL AND unique_products IS NOT NULL) > 0
  THEN corr(CAST(cancel_rate AS DOUBLE), CAST(unique_products AS DOUBLE)) END AS r FROM prof
UNION ALL
SELECT 'cancel_rate' AS a, 'avg_days_between_orders' AS b, CASE WHEN count(*) FILTER (WHERE cancel_rate IS NOT NULL AND avg_days_between_orders IS NOT NULL) >= 2
  AND stddev_samp(CAST(cancel_rate AS DOUBLE)) FILTER (WHERE cancel_rate IS NOT NULL AND avg_days_between_orders IS NOT NULL) > 0
  AND stddev_samp(CAST(avg_days_between_orders AS DOUBLE)) FILTER (WHERE cancel_rate IS NOT NULL AND avg_days_between_orders IS NOT NULL) > 0
  THEN corr(CAST(cancel_rate AS DOUBLE), CAST(avg_days_between_orders AS DOUBLE)) END AS r FROM prof
UNION ALL
SELECT 'return_rate' AS a, 'unique_categories' AS b, CASE WHEN count(*) FILTER (WHERE return_rate IS NOT NULL AND unique_categories IS NOT NULL) >= 2
  AND stddev_samp(CAST(return_rate AS DOUBLE)) FILTER (WHERE return_rate IS NOT NULL AND unique_categories IS NOT NULL) > 0
  AND stddev_samp(CAST(unique_categories AS DOUBLE)) FILTER (WHERE return_rate IS NOT NULL AND unique_categories IS NOT NULL) > 0
  THEN corr(CAST(return_rate AS DOUBLE), CAST(unique_categories AS DOUBLE)) END AS r FROM prof
UNION ALL
SELECT 'return_rate' AS a, 'avg_items_per_order' AS b, CASE WHEN count(*) FILTER (WHERE return_rate IS NOT NULL AND avg_items_per_order IS NOT NULL) >= 2
  AND stddev_samp(CAST(return_rate AS DOUBLE)) FILTER (WHERE return_rate IS NOT NULL AND avg_items_per_order IS NOT NULL) > 0
  AND stddev_samp(CAST(avg_items_per_order AS DOUBLE)) FILTER (WHERE return_rate IS NOT NULL AND avg_items_per_order IS NOT NULL) > 0
  THEN corr(CAST(return_rate AS DOUBLE), CAST(avg_items_per_order AS DOUBLE)) END AS r FROM prof
UNION ALL
SELECT 'return_rate' AS a, 'unique_products' AS b, CASE WHEN count(*) FILTER (WHERE return_rate IS NOT NULL AND unique_products IS NOT NULL) >= 2
  AND stddev_samp(CAST(return_rate AS DOUBLE)) FILTER (WHERE return_rate IS NOT NULL AND unique_products IS NOT NULL) > 0
  AND stddev_samp(CAST(unique_products AS DOUBLE)) FILTER (WHERE return_rate IS NOT NULL AND unique_products IS NOT NULL) > 0
  THEN corr(CAST(return_rate AS DOUBLE), CAST(unique_products AS DOUBLE)) END AS r FROM prof
UNION ALL
SELECT 'return_rate' AS a, 'avg_days_between_orders' AS b, CASE WHEN count(*) FILTER (WHERE return_rate IS NOT NULL AND avg_days_between_orders IS NOT NULL) >= 2
  AND stddev_samp(CAST(return_rate AS DOUBLE)) FILTER (WHERE return_rate IS NOT NULL AND avg_days_between_orders IS NOT NULL) > 0
  AND stddev_samp(CAST(avg_days_between_orders AS DOUBLE)) FILTER (WHERE return_rate IS NOT NULL AND avg_days_between_orders IS NOT NULL) > 0
  THEN corr(CAST(return_rate AS DOUBLE), CAST(avg_days_between_orders AS DOUBLE)) END AS r FROM prof
UNION ALL
SELECT 'unique_categories' AS a, 'avg_items_per_order' AS b, CASE WHEN count(*) FILTER (WHERE unique_categories IS NOT NULL AND avg_items_per_order IS NOT NULL) >= 2
  AND stddev_samp(CAST(unique_categories AS DOUBLE)) FILTER (WHERE unique_categories IS NOT NULL AND avg_items_per_order IS NOT NULL) > 0
  AND stddev_samp(CAST(avg_items_per_order AS DOUBLE)) FILTER (WHERE unique_categories IS NOT NULL AND avg_items_per_order IS NOT NULL) > 0
  THEN corr(CAST(unique_categories AS DOUBLE), CAST(avg_items_per_order AS DOUBLE)) END AS r FROM prof
UNION ALL
SELECT 'unique_categories' AS a, 'unique_products' AS b, CASE WHEN count(*) FILTER (WHERE unique_categories IS NOT NULL AND unique_products IS NOT NULL) >= 2
  AND stddev_samp(CAST(unique_categories AS DOUBLE)) FILTER (WHERE unique_categories IS NOT NULL AND unique_products IS NOT NULL) > 0
  AND stddev_samp(CAST(unique_products AS DOUBLE)) FILTER (WHERE unique_categories IS NOT NULL AND unique_products IS NOT NULL) > 0
  THEN corr(CAST(unique_categories AS DOUBLE), CAST(unique_products AS DOUBLE)) END AS r FROM prof
UNION ALL
SELECT 'unique_categories' AS a, 'avg_days_between_orders' AS b, CASE WHEN count(*) FILTER (WHERE unique_categories IS NOT NULL AND avg_days_between_orders IS NOT NULL) >= 2
  AND stddev_samp(CAST(unique_categories AS DOUBLE)) FILTER (WHERE unique_categories IS NOT NULL AND avg_days_between_orders IS NOT NULL) > 0
  AND stddev_samp(CAST(avg_days_between_orders AS DOUBLE)) FILTER (WHERE unique_categories IS NOT NULL AND avg_days_between_orders IS NOT NULL) > 0
  THEN corr(CAST(unique_categories AS DOUBLE), CAST(avg_days_between_orders AS DOUBLE)) END AS r FROM prof
UNION ALL
SELECT 'avg_items_per_order' AS a, 'unique_products' AS b, CASE WHEN count(*) FILTER (WHERE avg_items_per_order IS NOT NULL AND unique_products IS NOT NULL) >= 2
  AND stddev_samp(CAST(avg_items_per_order AS DOUBLE)) FILTER (WHERE avg_items_per_order IS NOT NULL AND unique_products IS NOT NULL) > 0
  AND stddev_samp(CAST(unique_products AS DOUBLE)) FILTER (WHERE avg_items_per_order IS NOT NULL AND unique_products IS NOT NULL) > 0
  THEN corr(CAST(avg_items_per_order AS DOUBLE), CAST(unique_products AS DOUBLE)) END AS r FROM prof
UNION ALL
SELECT 'avg_items_per_order' AS a, 'avg_days_between_orders' AS b, CASE WHEN count(*) FILTER (WHERE avg_items_per_order IS NOT NULL AND avg_days_between_orders IS NOT NULL) >= 2
  AND stddev_samp(CAST(avg_items_per_order AS DOUBLE)) FILTER (WHERE avg_items_per_order IS NOT NULL AND avg_days_between_orders IS NOT NULL) > 0
  AND stddev_samp(CAST(avg_days_between_orders AS DOUBLE)) FILTER (WHERE avg_items_per_order IS NOT NULL AND avg_days_between_orders IS NOT NULL) > 0
  THEN corr(CAST(avg_items_per_order AS DOUBLE), CAST(avg_days_between_orders AS DOUBLE)) END AS r FROM prof
UNION ALL
SELECT 'unique_products' AS a, 'avg_days_between_orders' AS b, CASE WHEN count(*) FILTER (WHERE unique_products IS NOT NULL AND avg_days_between_orders IS NOT NULL) >= 2
  AND stddev_samp(CAST(unique_products AS DOUBLE)) FILTER (WHERE unique_products IS NOT NULL AND avg_days_between_orders IS NOT NULL) > 0
  AND stddev_samp(CAST(avg_days_between_orders AS DOUBLE)) FILTER (WHERE unique_products IS NOT NULL AND avg_days_between_orders IS NOT NULL) > 0
  THEN corr(CAST(unique_products AS DOUBLE), CAST(avg_days_between_orders AS DOUBLE)) END AS r FROM prof
