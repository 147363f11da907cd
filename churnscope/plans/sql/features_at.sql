-- Customer features and labels with every date taken from ``w``: one row per cutoff with its windows.
w AS (
  SELECT * FROM (VALUES
    (DATE '2024-03-31', DATE '2023-10-01', DATE '2024-01-01', DATE '2024-05-31'),
    (DATE '2024-04-30', DATE '2023-11-01', DATE '2024-02-01', DATE '2024-06-30'),
    (DATE '2024-05-31', DATE '2023-12-01', DATE '2024-03-01', DATE '2024-07-31'),
    (DATE '2024-06-30', DATE '2024-01-01', DATE '2024-04-01', DATE '2024-08-31'))
    AS t(cutoff, obs_start, recent_start, pred_end)),
seen AS (
  SELECT w.*, o.*, lower(regexp_replace(o.status, '^\s+|\s+$', '', 'g')) AS state
  FROM w JOIN vo o ON o.order_date BETWEEN w.obs_start AND w.cutoff),
gaps AS (
  SELECT cutoff, customer_id, date_diff('day', lag(order_date) OVER (
    PARTITION BY cutoff, customer_id ORDER BY order_date, order_id), order_date) AS gap FROM seen),
mean_gaps AS (
  SELECT cutoff, customer_id, CAST(coalesce(sum(gap) // nullif(count(gap), 0), 0) AS BIGINT) AS avg_days
  FROM gaps GROUP BY cutoff, customer_id),
per_order AS (
  SELECT cutoff, customer_id,
    CAST(date_diff('day', max(order_date), cutoff) AS BIGINT) AS recency_days,
    CAST(count(*) AS BIGINT) AS frequency,
    CAST(sum(total_amount) AS DECIMAL(22, 2)) AS monetary,
    CAST(sum(total_amount) AS DOUBLE) / count(*) AS lifetime,
    CAST(sum(total_amount) FILTER (WHERE order_date >= recent_start) AS DOUBLE)
      / nullif(count(*) FILTER (WHERE order_date >= recent_start), 0) AS last_3m,
    CAST(count(*) FILTER (WHERE order_date >= recent_start) AS BIGINT) AS orders_last_3m,
    CAST(count(*) FILTER (WHERE order_date < recent_start) AS BIGINT) AS orders_first_3m,
    count(*) FILTER (WHERE state = 'cancelled') / count(*) AS cancel_rate,
    count(*) FILTER (WHERE state = 'returned') / count(*) AS return_rate
  FROM seen GROUP BY cutoff, customer_id),
per_line AS (
  SELECT s.cutoff, s.customer_id,
    count(DISTINCT lower(regexp_replace(l.category, '^\s+|\s+$', '', 'g'))) AS categories,
    count(DISTINCT lower(regexp_replace(l.product_name, '^\s+|\s+$', '', 'g'))) AS products,
    avg(l.quantity) AS quantity
  FROM seen s JOIN vl l ON l.order_id = s.order_id GROUP BY s.cutoff, s.customer_id),
features_at AS (
  SELECT o.cutoff, o.customer_id, o.recency_days, o.frequency, o.monetary,
    o.lifetime AS avg_order_value_lifetime, o.last_3m AS avg_order_value_last_3m,
    CASE WHEN o.lifetime > 0 THEN o.last_3m / o.lifetime ELSE 0 END AS trend_ratio,
    o.orders_last_3m, o.orders_first_3m, o.cancel_rate, o.return_rate,
    CAST(coalesce(l.categories, 0) AS BIGINT) AS unique_categories,
    coalesce(l.quantity, 0.0) AS avg_items_per_order,
    CAST(coalesce(l.products, 0) AS BIGINT) AS unique_products, g.avg_days AS avg_days_between_orders
  FROM per_order o
  JOIN mean_gaps g ON g.cutoff = o.cutoff AND g.customer_id IS NOT DISTINCT FROM o.customer_id
  LEFT JOIN per_line l ON l.cutoff = o.cutoff AND l.customer_id = o.customer_id)
