WITH {valid}
SELECT model, roc_auc FROM metric_auc
