WITH s AS (SELECT category, sum(engagement_rate) AS s, count(engagement_rate) AS n FROM videos_cleaned GROUP BY category)
SELECT v.category, v.video_id, v.title, v.channel_name, v.engagement_rate
FROM videos_cleaned v JOIN s ON v.category = s.category
WHERE v.engagement_rate * s.n > s.s
