WITH {valid},
w AS (
  SELECT * FROM (VALUES
    (DATE '2024-03-31', DATE '2023-10-01', DATE '2024-05-31'),
    (DATE '2024-04-30', DATE '2023-11-01', DATE '2024-06-30'),
    (DATE '2024-05-31', DATE '2023-12-01', DATE '2024-07-31'),
    (DATE '2024-06-30', DATE '2024-01-01', DATE '2024-08-31')) AS t(cutoff, obs_start, pred_end)),
per AS (
  SELECT w.cutoff, c.customer_id,
    count(DISTINCT o.order_id) FILTER (WHERE o.order_date BETWEEN w.obs_start AND w.cutoff) AS obs,
    count(DISTINCT o.order_id) FILTER (WHERE o.order_date > w.cutoff AND o.order_date <= w.pred_end) AS pred
  FROM w CROSS JOIN vc c JOIN vo o ON o.customer_id = c.customer_id
  GROUP BY w.cutoff, c.customer_id)
SELECT cutoff, CAST(count(*) AS BIGINT) AS labelled,
  CAST(count(*) FILTER (WHERE pred = 0) AS BIGINT) AS churned,
  count(*) FILTER (WHERE pred = 0) / count(*) AS churn_rate
FROM per WHERE obs > 0 GROUP BY cutoff ORDER BY cutoff
