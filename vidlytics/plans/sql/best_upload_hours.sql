SELECT upload_hour, avg(view_count::DOUBLE) AS avg_view_count FROM videos_cleaned GROUP BY upload_hour
