WITH s AS (SELECT category, upload_day, CAST(coalesce(upload_hour, 0) AS INTEGER) AS upload_hour,
                  avg(engagement_rate::DOUBLE) AS avg_engagement
           FROM videos_cleaned WHERE category IS NOT NULL AND upload_day IS NOT NULL GROUP BY 1, 2, 3)
SELECT category, upload_day, upload_hour, avg_engagement FROM (
  SELECT *, row_number() OVER (PARTITION BY category ORDER BY avg_engagement DESC NULLS LAST, upload_day, upload_hour) AS rn
  FROM s) WHERE rn = 1
