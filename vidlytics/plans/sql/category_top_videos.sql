SELECT video_id, title, channel_name, view_count, engagement_rate, performance_tier FROM videos_cleaned
WHERE category = 'Gaming' ORDER BY engagement_rate DESC NULLS LAST, video_id LIMIT 5
