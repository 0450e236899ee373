WITH w AS (
  SELECT category, CAST(date_trunc('week', published_at) AS DATE) AS week_start, CAST(sum(view_count) AS BIGINT) AS weekly_views
  FROM videos_cleaned WHERE published_at IS NOT NULL GROUP BY 1, 2),
l AS (SELECT *, lag(weekly_views) OVER (PARTITION BY category ORDER BY week_start) AS previous_week_views FROM w)
SELECT category, week_start, weekly_views, previous_week_views,
  weekly_views - previous_week_views AS week_over_week_growth_views,
  CASE WHEN previous_week_views IS NULL OR previous_week_views = 0 OR weekly_views IS NULL THEN NULL
       ELSE sign(weekly_views - previous_week_views)
            * ((2 * abs(weekly_views - previous_week_views)::HUGEINT * 10000 + previous_week_views)
               // (2 * previous_week_views::HUGEINT))::DOUBLE / 100 END AS week_over_week_growth_pct
FROM l
