SELECT category, count(*) AS viral_videos,
       100.0 * count(*) / (SELECT count(*) FROM videos_cleaned WHERE performance_tier = 'Viral' AND category IS NOT NULL) AS pct
FROM videos_cleaned WHERE performance_tier = 'Viral' AND category IS NOT NULL GROUP BY 1
