WITH g AS (SELECT upload_day, avg(engagement_rate::DOUBLE) AS avg_engagement, avg(view_count::DOUBLE) AS avg_views
           FROM videos_cleaned WHERE upload_day IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY avg_engagement DESC NULLS LAST, upload_day) AS INTEGER) AS rank, upload_day,
       avg_engagement, avg_views FROM g
