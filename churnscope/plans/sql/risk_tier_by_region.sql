WITH {valid}
SELECT lower(regexp_replace(c.region, '^\s+|\s+$', '', 'g')) AS region, t.tier,
  CAST(count(*) AS BIGINT) AS n
FROM tiered t JOIN vc c ON c.customer_id = t.customer_id
GROUP BY 1, 2
