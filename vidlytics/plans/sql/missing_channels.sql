SELECT channel_id, count(*) AS videos_count FROM videos
WHERE channel_id IS NOT NULL AND channel_id NOT IN (SELECT channel_id FROM channels WHERE channel_id IS NOT NULL)
GROUP BY 1
