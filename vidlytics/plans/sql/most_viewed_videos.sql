SELECT video_id, title, view_count FROM videos_cleaned ORDER BY view_count DESC NULLS LAST, video_id LIMIT 10
