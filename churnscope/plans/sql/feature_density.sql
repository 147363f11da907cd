WITH {valid},
st AS (
  SELECT feature, count(*) AS n, min(value) AS mn, max(value) AS mx, stddev_samp(value) AS sd
  FROM prof_long WHERE value IS NOT NULL GROUP BY feature HAVING stddev_samp(value) > 0),
grid AS (
  SELECT feature, n, mn, mx, sd * pow(n, -0.2) AS h, r.range AS point,
    mn + (mx - mn) * (r.range - 1) / 199 AS x
  FROM st, range(1, 201) r)
SELECT g.feature, CAST(g.point AS INTEGER) AS point, g.x,
  avg(exp(-0.5 * pow((g.x - l.value) / g.h, 2)) / sqrt(2 * pi())) / g.h * g.n * (g.mx - g.mn) / 20
    AS density
FROM grid g JOIN prof_long l ON l.feature = g.feature
WHERE l.value IS NOT NULL
GROUP BY g.feature, g.point, g.x, g.h, g.n, g.mx, g.mn
