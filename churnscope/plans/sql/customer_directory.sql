WITH {valid}
SELECT customer_id, name, '#' || CAST(customer_id AS VARCHAR) || ' - ' || coalesce(name, '') AS display
FROM vc ORDER BY customer_id
