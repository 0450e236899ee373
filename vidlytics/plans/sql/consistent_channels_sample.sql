SELECT channel_id, channel_name, stddev_samp(view_count::DOUBLE) AS stddev_view_count, count(video_id) AS video_count
FROM videos_cleaned GROUP BY 1, 2 ORDER BY stddev_view_count ASC NULLS LAST, channel_id, channel_name LIMIT 10
