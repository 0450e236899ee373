WITH v AS (SELECT engagement_rate::DOUBLE AS x FROM videos_cleaned WHERE engagement_rate IS NOT NULL),
s AS (SELECT count(*) AS n, min(x) AS a, max(x) AS b, stddev_samp(x) * pow(count(*), -0.2) AS h FROM v),
g AS (SELECT i AS point, a + i * (b - a) / 199 AS gx, n, h FROM s, range(200) r(i) WHERE n >= 2 AND h > 0)
SELECT CAST(point AS INTEGER) AS point, gx AS x,
       sum(exp(-pow(gx - x, 2) / (2 * h * h))) / (n * h * sqrt(2 * pi())) AS density
FROM g, v GROUP BY point, gx, n, h
