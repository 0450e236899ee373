SELECT channel_id, channel_name, stddev_pop(view_count::DOUBLE) AS stddev_view_count, count(*) AS video_count
FROM videos_cleaned GROUP BY 1, 2 HAVING count(*) >= 5
ORDER BY stddev_view_count ASC NULLS FIRST, channel_id, channel_name LIMIT 10
