SELECT avg(engagement_rate::DOUBLE) AS avg_engagement_rate FROM videos_cleaned
