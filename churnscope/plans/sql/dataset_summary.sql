WITH {valid}
SELECT (SELECT CAST(count(*) AS BIGINT) FROM prof) AS customers_with_features,
  14 AS feature_columns,
  (SELECT CAST(count(*) AS BIGINT) FROM vo) AS orders,
  (SELECT CAST(count(*) AS BIGINT) FROM vl) AS order_lines
