SELECT category, count(*) AS total_videos, CAST(coalesce(sum(view_count), 0) AS BIGINT) AS total_views,
         avg(view_count::DOUBLE) AS avg_views, avg(engagement_rate::DOUBLE) AS avg_engagement_rate,
         count(*) FILTER (WHERE performance_tier = 'Viral') AS viral_videos,
         CASE WHEN (SELECT coalesce(sum(view_count), 0) FROM videos_cleaned) = 0 THEN 0.0
              ELSE coalesce(sum(view_count), 0) * 100.0 / (SELECT sum(view_count) FROM videos_cleaned)::DOUBLE END
           AS pct_of_total_views
  FROM videos_cleaned WHERE category IS NOT NULL GROUP BY category
