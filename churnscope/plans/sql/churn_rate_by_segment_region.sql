WITH {valid}
SELECT lower(regexp_replace(region, '^\s+|\s+$', '', 'g')) AS region,
  lower(regexp_replace(segment, '^\s+|\s+$', '', 'g')) AS segment,
  CAST(count(*) AS BIGINT) AS customers,
  CAST(count(*) FILTER (WHERE is_churned = 1) AS BIGINT) AS churned,
  count(*) FILTER (WHERE is_churned = 1) / count(*) AS churn_rate
FROM labelled GROUP BY 1, 2
