WITH b AS (SELECT category, count(*) AS total_videos, avg(view_count::DOUBLE) AS avg_views,
                  avg(engagement_rate::DOUBLE) AS avg_engagement_rate FROM videos_cleaned GROUP BY category),
ch AS (SELECT category, channel_id, channel_name, sum(view_count) AS v FROM videos_cleaned GROUP BY 1, 2, 3),
tc AS (SELECT category, channel_name AS top_channel_name FROM (
         SELECT *, row_number() OVER (PARTITION BY category ORDER BY v DESC NULLS LAST, channel_id, channel_name) AS rn
         FROM ch) WHERE rn = 1),
h AS (SELECT category, upload_hour, avg(view_count::DOUBLE) AS m FROM videos_cleaned GROUP BY 1, 2),
bh AS (SELECT category, upload_hour AS best_upload_hour FROM (
         SELECT *, row_number() OVER (PARTITION BY category ORDER BY m DESC NULLS LAST, upload_hour NULLS FIRST) AS rn
         FROM h) WHERE rn = 1)
SELECT b.category, total_videos, avg_views, avg_engagement_rate, top_channel_name, best_upload_hour
FROM b LEFT JOIN tc ON b.category IS NOT DISTINCT FROM tc.category
       LEFT JOIN bh ON b.category IS NOT DISTINCT FROM bh.category
