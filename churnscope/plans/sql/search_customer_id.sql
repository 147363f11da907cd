WITH {valid}
SELECT customer_id, p FROM scored
WHERE regexp_matches(CAST(customer_id AS VARCHAR), '^10004|99$')
