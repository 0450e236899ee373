WITH ch AS (
  SELECT channel_id, channel_name, subscriber_count, total_video_count, total_channel_views, country,
         avg(engagement_rate::DOUBLE) AS channel_avg_engagement_rate, count(*) AS channel_videos_count
  FROM videos_cleaned
  WHERE channel_id IS NOT NULL AND channel_name IS NOT NULL AND subscriber_count IS NOT NULL
    AND total_video_count IS NOT NULL AND total_channel_views IS NOT NULL AND country IS NOT NULL
  GROUP BY 1, 2, 3, 4, 5, 6),
cat AS (SELECT category, count(*) AS total_videos, CAST(coalesce(sum(view_count), 0) AS BIGINT) AS total_views,
         avg(view_count::DOUBLE) AS avg_views, avg(engagement_rate::DOUBLE) AS avg_engagement_rate,
         count(*) FILTER (WHERE performance_tier = 'Viral') AS viral_videos,
         CASE WHEN (SELECT coalesce(sum(view_count), 0) FROM videos_cleaned) = 0 THEN 0.0
              ELSE coalesce(sum(view_count), 0) * 100.0 / (SELECT sum(view_count) FROM videos_cleaned)::DOUBLE END
           AS pct_of_total_views
  FROM videos_cleaned WHERE category IS NOT NULL GROUP BY category),
tier AS (SELECT category, performance_tier, count(*) AS videos_count,
         CAST(sum(count(*)) OVER (PARTITION BY category) AS BIGINT) AS category_total_videos,
         100.0 * count(*) / sum(count(*)) OVER (PARTITION BY category) AS pct_of_category
  FROM videos_cleaned WHERE category IS NOT NULL AND performance_tier IS NOT NULL GROUP BY 1, 2),
slot AS (SELECT upload_day, upload_hour, avg(engagement_rate::DOUBLE) AS slot_avg_engagement_rate
         FROM videos_cleaned WHERE upload_day IS NOT NULL AND upload_hour IS NOT NULL GROUP BY 1, 2)
SELECT v.video_id, ch.channel_avg_engagement_rate, ch.channel_videos_count,
       cat.pct_of_total_views AS category_pct_of_total_views, tier.pct_of_category AS tier_pct_of_category,
       slot.slot_avg_engagement_rate
FROM videos_cleaned v
LEFT JOIN ch ON v.channel_id = ch.channel_id AND v.channel_name = ch.channel_name
  AND v.subscriber_count = ch.subscriber_count AND v.total_video_count = ch.total_video_count
  AND v.total_channel_views = ch.total_channel_views AND v.country = ch.country
LEFT JOIN cat ON v.category = cat.category
LEFT JOIN tier ON v.category = tier.category AND v.performance_tier = tier.performance_tier
LEFT JOIN slot ON v.upload_day = slot.upload_day AND v.upload_hour = slot.upload_hour
