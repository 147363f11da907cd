WITH {valid},
regions AS (SELECT lower(regexp_replace(region, '^\s+|\s+$', '', 'g')) AS region FROM prof),
dens AS (
  SELECT feature FROM prof_long WHERE value IS NOT NULL
  GROUP BY feature HAVING stddev_samp(value) > 0)
SELECT 'eda_region_distribution' AS table_name,
  CAST(count(DISTINCT coalesce(region, '<null>')) AS BIGINT) AS rows FROM regions
UNION ALL SELECT 'eda_feature_histogram', CAST(60 AS BIGINT)
UNION ALL SELECT 'eda_feature_density', CAST(200 * count(*) AS BIGINT) FROM dens
UNION ALL SELECT 'eda_feature_correlation', CAST(91 AS BIGINT)
