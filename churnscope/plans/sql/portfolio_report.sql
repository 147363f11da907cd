WITH {valid}
SELECT CAST(count(*) AS BIGINT) AS customers,
  CAST(count(*) FILTER (WHERE tier = 'HIGH') AS BIGINT) AS high_risk,
  CAST(count(*) FILTER (WHERE tier = 'MEDIUM') AS BIGINT) AS medium_risk,
  avg(p) AS mean_probability
FROM tiered WHERE p BETWEEN 0.2 AND 1
