WITH g AS (SELECT category, sum(view_count) AS cv FROM videos_cleaned GROUP BY category),
t AS (SELECT sum(view_count) AS tv FROM videos_cleaned)
SELECT category, CAST(cv AS BIGINT) AS category_views,
  CASE WHEN tv IS NULL OR tv = 0 OR cv IS NULL THEN NULL
       ELSE ((2 * cv::HUGEINT * 10000 + tv) // (2 * tv::HUGEINT))::DOUBLE / 100 END AS pct_of_total_views
FROM g, t
