SELECT CASE WHEN title_length BETWEEN 0 AND 30 THEN '0-30' WHEN title_length BETWEEN 31 AND 60 THEN '31-60'
            WHEN title_length BETWEEN 61 AND 100 THEN '61-100' ELSE '100+' END AS title_length_bucket,
       avg(view_count::DOUBLE) AS avg_views, count(*) AS video_count
FROM videos_cleaned GROUP BY 1
