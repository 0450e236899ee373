SELECT upload_day, avg(engagement_rate::DOUBLE) AS avg_engagement_rate FROM videos_cleaned GROUP BY upload_day
