SELECT CASE WHEN published_at >= TIMESTAMP '2026-07-01 00:00:00' - INTERVAL 30 DAY THEN 'Last 30 days' ELSE 'Older' END
         AS period_group,
       count(*) AS video_count, avg(engagement_rate::DOUBLE) AS avg_engagement_rate, avg(view_count::DOUBLE) AS avg_views
FROM videos_cleaned GROUP BY 1
