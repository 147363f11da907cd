WITH {valid},
t AS (
  SELECT l.customer_id, l.is_churned, regexp_replace(c.signup_date, '^\s+|\s+$', '', 'g') AS s
  FROM labelled l JOIN vc c ON c.customer_id = l.customer_id),
d AS (
  SELECT *, CASE WHEN regexp_matches(s, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
      AND strftime(try_strptime(s, '%Y-%m-%d'), '%Y-%m-%d') = s
    THEN strftime(try_strptime(s, '%Y-%m-%d'), '%Y-%m') END AS cohort
  FROM t)
SELECT cohort, CAST(count(*) AS BIGINT) AS customers,
  CAST(count(*) FILTER (WHERE is_churned = 1) AS BIGINT) AS churned,
  count(*) FILTER (WHERE is_churned = 1) / count(*) AS churn_rate
FROM d GROUP BY cohort
