WITH {valid}
SELECT customer_id, name, region, segment, obs_order_count, pred_order_count, is_churned
FROM labelled
