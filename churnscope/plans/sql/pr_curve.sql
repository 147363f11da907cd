WITH {valid}
SELECT DISTINCT model, probability AS threshold, CAST(tp_at AS DOUBLE) / n_at AS precision,
  CASE WHEN n_pos > 0 THEN CAST(tp_at AS DOUBLE) / n_pos END AS recall
FROM pr_rows
UNION ALL
SELECT DISTINCT model, CAST(NULL AS DOUBLE), 1.0, 0.0 FROM preds
