WITH {valid}
SELECT customer_id, p, tier, monetary, frequency, recency_days, avg_order_value_lifetime,
  CASE WHEN recency_days <= 30 THEN 'Active' ELSE 'Inactive' END AS activity
FROM tiered
