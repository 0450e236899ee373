SELECT category, performance_tier, count(*) AS videos_count,
         CAST(sum(count(*)) OVER (PARTITION BY category) AS BIGINT) AS category_total_videos,
         100.0 * count(*) / sum(count(*)) OVER (PARTITION BY category) AS pct_of_category
  FROM videos_cleaned WHERE category IS NOT NULL AND performance_tier IS NOT NULL GROUP BY 1, 2
