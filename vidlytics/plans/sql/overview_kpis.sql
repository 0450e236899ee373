SELECT count(*) AS total_videos, avg(engagement_rate::DOUBLE) AS avg_engagement,
       CAST(coalesce(sum(view_count), 0) AS BIGINT) AS total_views,
       (SELECT category FROM videos_cleaned WHERE category IS NOT NULL GROUP BY category
        ORDER BY count(*) DESC, category LIMIT 1) AS top_category
FROM videos_cleaned
