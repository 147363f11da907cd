WITH {valid}
SELECT model, pr_auc FROM metric_ap
