WITH {valid},
b AS (SELECT feature, min(value) AS mn, max(value) AS mx FROM prof_long GROUP BY feature),
edges AS (
  SELECT feature, mn, mx, r.range AS bin,
    mn + (mx - mn) * (r.range - 1) / 20 AS lo,
    CASE WHEN r.range = 20 THEN mx ELSE mn + (mx - mn) * r.range / 20 END AS hi
  FROM b, range(1, 21) r)
SELECT e.feature, CAST(e.bin AS INTEGER) AS bin, e.lo, e.hi,
  CAST((SELECT count(*) FROM prof_long l WHERE l.feature = e.feature AND l.value IS NOT NULL AND (
    (e.mn = e.mx AND e.bin = 1)
    OR (e.mn < e.mx AND l.value >= e.lo AND (l.value < e.hi OR (e.bin = 20 AND l.value <= e.hi)))))
    AS BIGINT) AS n
FROM edges e
