WITH {valid}
SELECT * FROM features
WHERE customer_id IN (SELECT customer_id FROM score_requests WHERE customer_id IS NOT NULL)
