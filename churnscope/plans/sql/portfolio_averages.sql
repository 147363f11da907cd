WITH {valid}
SELECT avg(CAST(monetary AS DOUBLE)) AS avg_monetary, avg(CAST(frequency AS DOUBLE)) AS avg_frequency,
  avg(CAST(recency_days AS DOUBLE)) AS avg_recency_days
FROM features
