WITH d(day_order, upload_day) AS (VALUES (1, 'Monday'), (2, 'Tuesday'), (3, 'Wednesday'), (4, 'Thursday'),
                                         (5, 'Friday'), (6, 'Saturday'), (7, 'Sunday'))
SELECT d.day_order, d.upload_day, count(*) AS video_count FROM videos_cleaned v JOIN d ON v.upload_day = d.upload_day
GROUP BY 1, 2
