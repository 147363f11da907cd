WITH {valid},
{features_at}
SELECT f.*, CAST(NOT EXISTS (
    SELECT 1 FROM vo o JOIN w ON w.cutoff = f.cutoff
    WHERE o.customer_id = f.customer_id AND o.order_date > f.cutoff AND o.order_date <= w.pred_end) AS INTEGER) AS is_churned
FROM features_at f WHERE f.customer_id IN (SELECT customer_id FROM vc)
