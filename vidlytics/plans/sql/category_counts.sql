SELECT category, count(*) AS count FROM videos_cleaned GROUP BY category
