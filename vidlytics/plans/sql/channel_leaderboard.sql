WITH t AS (SELECT channel_id, channel_name, avg(engagement_rate::DOUBLE) AS avg_engagement,
         CAST(coalesce(sum(view_count), 0) AS BIGINT) AS total_views, count(*) AS video_count
  FROM videos_cleaned GROUP BY 1, 2 ORDER BY avg_engagement DESC NULLS LAST, channel_id, channel_name LIMIT 20)
SELECT CAST(row_number() OVER (ORDER BY avg_engagement DESC NULLS LAST, channel_id, channel_name) AS INTEGER) AS rank, *
FROM t
