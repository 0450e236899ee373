SELECT DISTINCT category, (SELECT CAST(coalesce(max(view_count), 0) AS BIGINT) FROM videos_cleaned) AS max_views
FROM videos_cleaned WHERE category IS NOT NULL
