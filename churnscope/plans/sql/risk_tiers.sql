WITH {valid}
SELECT customer_id, p, tier FROM tiered
