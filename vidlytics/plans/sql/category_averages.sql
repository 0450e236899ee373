SELECT category, avg(engagement_rate::DOUBLE) AS avg_engagement_rate, avg(view_count::DOUBLE) AS avg_view_count,
       avg(like_to_view_ratio::DOUBLE) AS avg_like_to_view_ratio
FROM videos_cleaned GROUP BY category
