SELECT upload_day, CAST(coalesce(upload_hour, 0) AS INTEGER) AS upload_hour, avg(engagement_rate::DOUBLE) AS avg_engagement
FROM videos_cleaned WHERE upload_day IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 1
ORDER BY avg_engagement DESC NULLS LAST, upload_day, upload_hour LIMIT 1
