WITH {valid},
r AS (
  SELECT lower(regexp_replace(c.region, '^\s+|\s+$', '', 'g')) AS region, t.customer_id, t.p, t.tier
  FROM tiered t JOIN vc c ON c.customer_id = t.customer_id),
k AS (
  SELECT *, row_number() OVER (PARTITION BY region ORDER BY p DESC, customer_id) AS rk FROM r)
SELECT region, CAST(rk AS INTEGER) AS rank, customer_id, p, tier FROM k WHERE rk <= 10
