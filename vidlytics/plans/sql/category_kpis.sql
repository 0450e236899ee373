SELECT category, count(*) AS videos, avg(engagement_rate::DOUBLE) AS avg_engagement, avg(view_count::DOUBLE) AS avg_views,
       100.0 * count(*) FILTER (WHERE performance_tier = 'Viral') / count(*) AS viral_pct
FROM videos_cleaned WHERE category IS NOT NULL GROUP BY 1
