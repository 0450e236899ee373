SELECT duration_category, count(*) AS video_count, avg(view_count::DOUBLE) AS avg_views,
       avg(engagement_rate::DOUBLE) AS avg_engagement_rate
FROM videos_cleaned GROUP BY 1
