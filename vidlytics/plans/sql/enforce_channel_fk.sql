SELECT * FROM videos WHERE channel_id IN (SELECT channel_id FROM channels WHERE channel_id IS NOT NULL)
