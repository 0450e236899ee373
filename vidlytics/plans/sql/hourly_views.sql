WITH g AS (SELECT CAST(coalesce(upload_hour, 0) AS INTEGER) AS upload_hour, avg(view_count::DOUBLE) AS avg_views
           FROM videos_cleaned GROUP BY 1),
p AS (SELECT upload_hour FROM g ORDER BY avg_views DESC NULLS LAST, upload_hour LIMIT 1)
SELECT g.upload_hour, avg_views, g.upload_hour = (SELECT upload_hour FROM p) AS is_peak FROM g
