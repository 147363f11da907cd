WITH {valid},
r AS (
  SELECT customer_id, is_churned AS label,
    CAST(recency_days AS DOUBLE) / (CAST(recency_days AS DOUBLE) + 60.0 * CAST(frequency AS DOUBLE)) AS p
  FROM matrix),
k AS (
  SELECT *, row_number() OVER (ORDER BY p DESC, customer_id) AS rk, count(*) OVER () AS n,
    sum(label) OVER () AS pos
  FROM r),
d AS (
  SELECT CAST(floor((rk - 1) * 10 / n) + 1 AS INTEGER) AS decile, label, n, pos FROM k),
g AS (
  SELECT decile, count(*) AS customers, count(*) FILTER (WHERE label = 1) AS churned,
    max(n) AS n, max(pos) AS pos
  FROM d GROUP BY decile)
SELECT decile, CAST(customers AS BIGINT) AS customers, CAST(churned AS BIGINT) AS churned,
  churned / customers AS churn_rate,
  CASE WHEN pos > 0 THEN (churned / customers) / (pos / n) END AS lift,
  CASE WHEN pos > 0 THEN sum(churned) OVER (ORDER BY decile) / pos END AS cumulative_capture
FROM g ORDER BY decile
