SELECT 'channels_null_key' AS rule, CAST((SELECT count(*) FROM channels WHERE channel_id IS NULL) AS BIGINT) AS violations
UNION ALL
SELECT 'channels_duplicate_key' AS rule, CAST((SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM channels WHERE channel_id IS NOT NULL GROUP BY channel_id HAVING count(*) > 1)) AS BIGINT) AS violations
UNION ALL
SELECT 'videos_null_key' AS rule, CAST((SELECT count(*) FROM videos WHERE video_id IS NULL) AS BIGINT) AS violations
UNION ALL
SELECT 'videos_duplicate_key' AS rule, CAST((SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM videos WHERE video_id IS NOT NULL GROUP BY video_id HAVING count(*) > 1)) AS BIGINT) AS violations
UNION ALL
SELECT 'videos_null_channel' AS rule, CAST((SELECT count(*) FROM videos WHERE channel_id IS NULL) AS BIGINT) AS violations
UNION ALL
SELECT 'videos_orphan_channel' AS rule, CAST((SELECT count(*) FROM videos WHERE channel_id IS NOT NULL AND channel_id NOT IN (SELECT channel_id FROM channels WHERE channel_id IS NOT NULL)) AS BIGINT) AS violations
UNION ALL
SELECT 'too_long:channels.channel_id' AS rule, CAST((SELECT count(*) FROM channels WHERE length(channel_id) > 50) AS BIGINT) AS violations
UNION ALL
SELECT 'too_long:channels.channel_name' AS rule, CAST((SELECT count(*) FROM channels WHERE length(channel_name) > 255) AS BIGINT) AS violations
UNION ALL
SELECT 'too_long:channels.country' AS rule, CAST((SELECT count(*) FROM channels WHERE length(country) > 100) AS BIGINT) AS violations
UNION ALL
SELECT 'too_long:videos.video_id' AS rule, CAST((SELECT count(*) FROM videos WHERE length(video_id) > 50) AS BIGINT) AS violations
UNION ALL
SELECT 'too_long:videos.title' AS rule, CAST((SELECT count(*) FROM videos WHERE length(title) > 500) AS BIGINT) AS violations
UNION ALL
SELECT 'too_long:videos.channel_id' AS rule, CAST((SELECT count(*) FROM videos WHERE length(channel_id) > 50) AS BIGINT) AS violations
UNION ALL
SELECT 'too_long:videos.category' AS rule, CAST((SELECT count(*) FROM videos WHERE length(category) > 50) AS BIGINT) AS violations
UNION ALL
SELECT 'too_long:videos.upload_day' AS rule, CAST((SELECT count(*) FROM videos WHERE length(upload_day) > 20) AS BIGINT) AS violations
