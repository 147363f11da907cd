WITH {valid}
SELECT lower(regexp_replace(region, '^\s+|\s+$', '', 'g')) AS region, CAST(count(*) AS BIGINT) AS n
FROM prof GROUP BY 1 ORDER BY n DESC, region NULLS FIRST
