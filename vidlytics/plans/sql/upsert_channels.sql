WITH b AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY channel_id ORDER BY seq DESC) AS rn FROM channel_batch) WHERE rn = 1)
SELECT channel_id, channel_name, subscriber_count, total_video_count, total_channel_views, country, collected_at
FROM channels WHERE channel_id NOT IN (SELECT channel_id FROM b)
UNION ALL
SELECT channel_id, channel_name, subscriber_count, total_video_count, total_channel_views, country, collected_at FROM b
