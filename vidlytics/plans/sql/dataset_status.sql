SELECT count(*) AS n_videos, count(DISTINCT category) AS n_categories, max(collected_at) AS last_updated
FROM videos_cleaned
