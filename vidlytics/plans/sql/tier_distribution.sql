SELECT performance_tier, count(*) AS count,
       100.0 * count(*) / (SELECT count(*) FROM videos_cleaned WHERE performance_tier IS NOT NULL) AS pct
FROM videos_cleaned WHERE performance_tier IS NOT NULL GROUP BY 1
