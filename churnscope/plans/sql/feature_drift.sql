WITH {valid},
{features_at},
long AS (
  SELECT cutoff = DATE '2024-03-31' AS old, feature, value
  FROM (SELECT cutoff, COLUMNS(* EXCLUDE (cutoff, customer_id))::DOUBLE FROM features_at
        WHERE cutoff IN (DATE '2024-03-31', DATE '2024-06-30'))
  UNPIVOT INCLUDE NULLS (value FOR feature IN (* EXCLUDE (cutoff)))),
points AS (
  SELECT feature, round(value, 6) AS x, count(*) FILTER (WHERE old) AS b, count(*) FILTER (WHERE NOT old) AS c
  FROM long WHERE value IS NOT NULL GROUP BY feature, x),
shares AS (
  SELECT feature, sum(b) OVER upto / sum(b) OVER whole - sum(c) OVER upto / sum(c) OVER whole AS gap FROM points
  WINDOW upto AS (PARTITION BY feature ORDER BY x), whole AS (PARTITION BY feature)),
distances AS (SELECT feature, max(abs(gap)) AS distance FROM shares GROUP BY feature)
SELECT l.feature,
  count(*) FILTER (WHERE old AND value IS NULL) / nullif(count(*) FILTER (WHERE old), 0) AS baseline_null_share,
  count(*) FILTER (WHERE NOT old AND value IS NULL) / nullif(count(*) FILTER (WHERE NOT old), 0) AS current_null_share,
  avg(value) FILTER (WHERE old) AS baseline_mean, avg(value) FILTER (WHERE NOT old) AS current_mean,
  any_value(d.distance) AS distance
FROM long l LEFT JOIN distances d ON d.feature = l.feature GROUP BY l.feature
