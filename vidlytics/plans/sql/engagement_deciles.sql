WITH b AS (SELECT engagement_rate, ntile(10) OVER (ORDER BY engagement_rate NULLS FIRST) AS bkt FROM videos_cleaned)
SELECT CAST(bkt AS INTEGER) AS engagement_bucket, min(engagement_rate) AS bucket_min_engagement,
       max(engagement_rate) AS bucket_max_engagement, count(*) AS video_count
FROM b GROUP BY bkt
