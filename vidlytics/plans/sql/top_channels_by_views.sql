SELECT channel_id, channel_name, CAST(coalesce(sum(view_count), 0) AS BIGINT) AS total_views
FROM videos_cleaned GROUP BY 1, 2 ORDER BY total_views DESC, channel_id, channel_name LIMIT 10
