WITH {valid}
SELECT model, actual, predicted, CAST(n AS BIGINT) AS n FROM (
  SELECT model, 0 AS actual, 0 AS predicted, tn AS n FROM counts
  UNION ALL SELECT model, 0, 1, fp FROM counts
  UNION ALL SELECT model, 1, 0, fn FROM counts
  UNION ALL SELECT model, 1, 1, tp FROM counts)
