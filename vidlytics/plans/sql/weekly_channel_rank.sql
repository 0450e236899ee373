WITH w AS (
  SELECT category, CAST(date_trunc('week', published_at) AS DATE) AS week_start, channel_id, channel_name,
    sum(view_count) AS weekly_views
  FROM videos_cleaned WHERE published_at IS NOT NULL
  GROUP BY category, week_start, channel_id, channel_name)
SELECT category, week_start, channel_id, channel_name, weekly_views,
  CAST(rank() OVER (PARTITION BY category, week_start ORDER BY weekly_views DESC NULLS LAST) AS INTEGER) AS views_rank
FROM w
