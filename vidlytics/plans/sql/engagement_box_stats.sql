WITH r AS (SELECT category, engagement_rate::DOUBLE AS x FROM videos_cleaned
           WHERE category IS NOT NULL AND engagement_rate IS NOT NULL),
q AS (SELECT category, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3
      FROM r GROUP BY 1),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT f.category, q1, median, q3, min(x) FILTER (WHERE x >= lo) AS whisker_lo, max(x) FILTER (WHERE x <= hi) AS whisker_hi,
       count(*) FILTER (WHERE x < lo OR x > hi) AS outliers
FROM r JOIN f ON r.category = f.category GROUP BY f.category, q1, median, q3
