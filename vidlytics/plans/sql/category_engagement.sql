SELECT category, avg(engagement_rate::DOUBLE) AS avg_engagement FROM videos_cleaned GROUP BY category
