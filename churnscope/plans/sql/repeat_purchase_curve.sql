WITH {valid},
d AS (SELECT DISTINCT customer_id, order_date FROM vo
      WHERE order_date BETWEEN DATE '2024-01-01' AND DATE '2024-08-31'),
w AS (SELECT order_date, lead(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS back FROM d),
l AS (SELECT CAST(date_diff('day', order_date, coalesce(back, DATE '2024-08-31')) AS INTEGER) AS days,
             back IS NOT NULL AS returned FROM w),
r AS (SELECT DISTINCT days FROM l WHERE returned),
c AS (SELECT r.days, (SELECT count(*) FROM l WHERE l.days >= r.days) AS at_risk,
             (SELECT count(*) FROM l WHERE l.days = r.days AND l.returned) AS returned FROM r)
SELECT days, at_risk, returned,
  (SELECT product(1 - e.returned / e.at_risk) FROM c e WHERE e.days <= c.days) AS still_away
FROM c ORDER BY days
