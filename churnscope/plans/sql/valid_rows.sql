-- Valid rows of the raw exports: exact repeats once, keys with differing rows dropped.
po AS (
  SELECT DISTINCT * FROM purchase_orders
  WHERE order_date IS NOT NULL AND total_amount IS NOT NULL),
vo AS (
  SELECT * FROM po WHERE order_id IN (
    SELECT order_id FROM po GROUP BY order_id HAVING count(*) = 1)),
li AS (
  SELECT DISTINCT * FROM order_items WHERE order_id IN (SELECT order_id FROM vo)),
vl AS (
  SELECT * FROM li WHERE item_id IN (
    SELECT item_id FROM li GROUP BY item_id HAVING count(*) = 1)),
cu AS (SELECT DISTINCT * FROM customers),
vc AS (
  SELECT * FROM cu WHERE customer_id IN (
    SELECT customer_id FROM cu GROUP BY customer_id HAVING count(*) = 1)),
obs AS (
  SELECT * FROM vo WHERE order_date BETWEEN DATE '2024-01-01' AND DATE '2024-06-30'),
obs_gaps AS (
  SELECT order_id, customer_id, order_date,
         date_diff('day', lag(order_date) OVER (
           PARTITION BY customer_id ORDER BY order_date, order_id), order_date) AS gap
  FROM obs),
feat_orders AS (
  SELECT customer_id,
    CAST(date_diff('day', max(order_date), DATE '2024-06-30') AS BIGINT) AS recency_days,
    CAST(count(DISTINCT order_id) AS BIGINT) AS frequency,
    CAST(sum(total_amount) AS DECIMAL(22, 2)) AS monetary,
    CAST(sum(total_amount) AS DOUBLE) / count(*) AS avg_order_value_lifetime,
    CAST(sum(total_amount) FILTER (WHERE order_date >= DATE '2024-04-01') AS DOUBLE)
      / nullif(count(*) FILTER (WHERE order_date >= DATE '2024-04-01'), 0) AS avg_order_value_last_3m,
    CAST(count(DISTINCT order_id) FILTER (WHERE order_date >= DATE '2024-04-01') AS BIGINT) AS orders_last_3m,
    CAST(count(DISTINCT order_id) FILTER (WHERE order_date < DATE '2024-04-01') AS BIGINT) AS orders_first_3m,
    count(*) FILTER (WHERE lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) = 'cancelled')
      / count(*) AS cancel_rate,
    count(*) FILTER (WHERE lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) = 'returned')
      / count(*) AS return_rate
  FROM obs GROUP BY customer_id),
feat_gaps AS (
  SELECT customer_id,
    CAST(coalesce(sum(gap) // nullif(count(gap), 0), 0) AS BIGINT) AS avg_days_between_orders
  FROM obs_gaps GROUP BY customer_id),
feat_items AS (
  SELECT o.customer_id,
    count(DISTINCT lower(regexp_replace(l.category, '^\s+|\s+$', '', 'g'))) AS unique_categories,
    count(DISTINCT lower(regexp_replace(l.product_name, '^\s+|\s+$', '', 'g'))) AS unique_products,
    avg(l.quantity) AS avg_items_per_order
  FROM vl l JOIN obs o ON l.order_id = o.order_id GROUP BY o.customer_id),
features AS (
  SELECT f.customer_id, f.recency_days, f.frequency, f.monetary,
    f.avg_order_value_lifetime, f.avg_order_value_last_3m,
    CASE WHEN f.avg_order_value_lifetime > 0
         THEN f.avg_order_value_last_3m / f.avg_order_value_lifetime ELSE 0 END AS trend_ratio,
    f.orders_last_3m, f.orders_first_3m, f.cancel_rate, f.return_rate,
    CAST(coalesce(i.unique_categories, 0) AS BIGINT) AS unique_categories,
    coalesce(i.avg_items_per_order, 0.0) AS avg_items_per_order,
    CAST(coalesce(i.unique_products, 0) AS BIGINT) AS unique_products,
    g.avg_days_between_orders
  FROM feat_orders f
  LEFT JOIN feat_items i ON i.customer_id = f.customer_id
  JOIN feat_gaps g ON g.customer_id = f.customer_id),
labels AS (
  SELECT c.customer_id, c.name, c.region, c.segment,
    CAST(count(DISTINCT o.order_id) FILTER (
      WHERE o.order_date BETWEEN DATE '2024-01-01' AND DATE '2024-06-30') AS BIGINT) AS obs_order_count,
    CAST(count(DISTINCT o.order_id) FILTER (
      WHERE o.order_date BETWEEN DATE '2024-07-01' AND DATE '2024-08-31') AS BIGINT) AS pred_order_count
  FROM vc c LEFT JOIN vo o ON o.customer_id = c.customer_id
  GROUP BY c.customer_id, c.name, c.region, c.segment
  HAVING count(DISTINCT o.order_id) FILTER (
      WHERE o.order_date BETWEEN DATE '2024-01-01' AND DATE '2024-06-30') > 0),
labelled AS (
  SELECT *, CAST(CASE WHEN pred_order_count = 0 THEN 1 ELSE 0 END AS INTEGER) AS is_churned
  FROM labels)
,
matrix AS (
  SELECT f.*, l.is_churned FROM features f JOIN labelled l ON l.customer_id = f.customer_id),
preds AS (
  SELECT 'recency_model' AS model, is_churned AS label,
    CAST(recency_days AS DOUBLE) / (CAST(recency_days AS DOUBLE) + 60.0 * CAST(frequency AS DOUBLE)) AS probability
  FROM matrix
  UNION ALL
  SELECT 'frequency_model', is_churned, 1.0 / (1.0 + CAST(frequency AS DOUBLE)) FROM matrix),
scored AS (
  SELECT f.*, CAST(recency_days AS DOUBLE)
    / (CAST(recency_days AS DOUBLE) + 60.0 * CAST(frequency AS DOUBLE)) AS p
  FROM features f),
tiered AS (
  SELECT *, CASE WHEN p IS NULL OR isnan(p) THEN NULL WHEN p >= 0.7 THEN 'HIGH'
                 WHEN p >= 0.4 THEN 'MEDIUM' ELSE 'LOW' END AS tier
  FROM scored),
counts AS (
  SELECT model,
    count(*) FILTER (WHERE label = 1 AND probability > 0.5) AS tp,
    count(*) FILTER (WHERE label = 0 AND probability > 0.5) AS fp,
    count(*) FILTER (WHERE label = 1 AND NOT probability > 0.5) AS fn,
    count(*) FILTER (WHERE label = 0 AND NOT probability > 0.5) AS tn
  FROM preds GROUP BY model),
pr_rows AS (
  SELECT model, label, probability,
    sum(CASE WHEN label = 1 THEN 1 ELSE 0 END) OVER (PARTITION BY model ORDER BY probability DESC
      RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tp_at,
    count(*) OVER (PARTITION BY model ORDER BY probability DESC
      RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS n_at,
    sum(CASE WHEN label = 1 THEN 1 ELSE 0 END) OVER (PARTITION BY model) AS n_pos,
    sum(CASE WHEN label = 0 THEN 1 ELSE 0 END) OVER (PARTITION BY model) AS n_neg,
    rank() OVER (PARTITION BY model ORDER BY probability)
      + (count(*) OVER (PARTITION BY model, probability) - 1) / 2.0 AS mid_rank
  FROM preds),
metric_ap AS (
  SELECT model, CASE WHEN max(n_pos) > 0 THEN
    CAST(sum(CASE WHEN label = 1 THEN tp_at / n_at END) AS DOUBLE) / max(n_pos) END AS pr_auc
  FROM pr_rows GROUP BY model),
metric_auc AS (
  SELECT model, CASE WHEN max(n_pos) > 0 AND max(n_neg) > 0 THEN
    (sum(CASE WHEN label = 1 THEN mid_rank END) - max(n_pos) * (max(n_pos) + 1) / 2.0)
      / (max(n_pos) * max(n_neg)) END AS roc_auc
  FROM pr_rows GROUP BY model),
metric_f1 AS (
  SELECT model, CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0
    ELSE 2.0 * tp / (2 * tp + fp + fn) END AS f1
  FROM counts)
,
prof AS (
  SELECT c.customer_id, c.name, c.email, c.signup_date, c.region, c.segment,
    f.recency_days, f.frequency, f.monetary, f.avg_order_value_lifetime,
    f.avg_order_value_last_3m, f.trend_ratio, f.orders_last_3m, f.orders_first_3m,
    f.cancel_rate, f.return_rate, f.unique_categories, f.avg_items_per_order,
    f.unique_products, f.avg_days_between_orders
  FROM vc c JOIN features f ON f.customer_id = c.customer_id),
prof_long AS (
  SELECT 'recency_days' AS feature, CAST(recency_days AS DOUBLE) AS value FROM prof
  UNION ALL SELECT 'frequency', CAST(frequency AS DOUBLE) FROM prof
  UNION ALL SELECT 'monetary', CAST(monetary AS DOUBLE) FROM prof)
