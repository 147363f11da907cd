WITH {valid}
SELECT customer_id, p FROM scored WHERE p BETWEEN 0.3 AND 0.8
