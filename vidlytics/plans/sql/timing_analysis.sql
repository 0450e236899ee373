SELECT upload_day, upload_hour, count(*) AS videos_count, avg(engagement_rate::DOUBLE) AS avg_engagement_rate,
       avg(view_count::DOUBLE) AS avg_views
FROM videos_cleaned WHERE upload_day IS NOT NULL AND upload_hour IS NOT NULL GROUP BY 1, 2
