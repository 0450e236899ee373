SELECT channel_id, channel_name, avg(engagement_rate::DOUBLE) AS avg_engagement_rate, count(*) AS video_count
FROM videos_cleaned GROUP BY channel_id, channel_name HAVING count(*) >= 5
ORDER BY avg_engagement_rate DESC NULLS LAST, channel_id, channel_name LIMIT 10
