WITH {valid}
SELECT model, f1 FROM metric_f1
