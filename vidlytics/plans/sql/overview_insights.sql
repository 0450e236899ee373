WITH c AS (SELECT category, avg(engagement_rate::DOUBLE) AS m FROM videos_cleaned WHERE category IS NOT NULL
           GROUP BY 1 ORDER BY m DESC NULLS LAST, category LIMIT 1),
h AS (SELECT coalesce(upload_hour, 0) AS h, avg(view_count::DOUBLE) AS m FROM videos_cleaned GROUP BY 1
      ORDER BY m DESC NULLS LAST, h LIMIT 1),
o AS (SELECT avg(engagement_rate::DOUBLE) AS m FROM videos_cleaned)
SELECT (SELECT category FROM c) AS best_category, (SELECT m FROM c) AS best_engagement,
       CAST((SELECT h FROM h) AS INTEGER) AS best_hour, abs(o.m - 4.5) AS delta,
       CASE WHEN o.m >= 4.5 THEN 'above' ELSE 'below' END AS direction
FROM o
