WITH {valid},
cls AS (
  SELECT model, '0' AS row_label,
    CASE WHEN tn + fn = 0 THEN 0.0 ELSE tn / (tn + fn) END AS precision,
    CASE WHEN tn + fp = 0 THEN 0.0 ELSE tn / (tn + fp) END AS recall,
    CASE WHEN 2 * tn + fn + fp = 0 THEN 0.0 ELSE 2.0 * tn / (2 * tn + fn + fp) END AS f1,
    tn + fp AS support
  FROM counts
  UNION ALL
  SELECT model, '1',
    CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END,
    CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END,
    CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2.0 * tp / (2 * tp + fp + fn) END,
    tp + fn
  FROM counts),
totals AS (SELECT model, tp + fp + fn + tn AS n, tp + tn AS right_ FROM counts)
SELECT model, row_label, precision, recall, f1, CAST(support AS BIGINT) AS support FROM cls
UNION ALL
SELECT model, 'accuracy', a, a, a, CAST(n AS BIGINT) FROM (
  SELECT model, n, CASE WHEN n = 0 THEN 0.0 ELSE right_ / n END AS a FROM totals)
UNION ALL
SELECT c.model, 'macro avg', avg(precision), avg(recall), avg(f1), CAST(max(t.n) AS BIGINT)
FROM cls c JOIN totals t ON t.model = c.model GROUP BY c.model
UNION ALL
SELECT c.model, 'weighted avg',
  CASE WHEN max(t.n) = 0 THEN 0.0 ELSE sum(precision * support) / max(t.n) END,
  CASE WHEN max(t.n) = 0 THEN 0.0 ELSE sum(recall * support) / max(t.n) END,
  CASE WHEN max(t.n) = 0 THEN 0.0 ELSE sum(f1 * support) / max(t.n) END,
  CAST(max(t.n) AS BIGINT)
FROM cls c JOIN totals t ON t.model = c.model GROUP BY c.model
