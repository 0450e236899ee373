WITH latest AS (SELECT category, date_trunc('month', max(published_at)) AS m FROM videos_cleaned WHERE published_at IS NOT NULL GROUP BY category),
s AS (
  SELECT l.category, l.m::DATE AS month_start,
    sum(v.view_count) FILTER (date_trunc('month', v.published_at) = l.m)::BIGINT AS current_views,
    sum(v.view_count) FILTER (date_trunc('month', v.published_at) = l.m - INTERVAL 1 MONTH)::BIGINT AS previous_views
  FROM latest l JOIN videos_cleaned v ON v.category IS NOT DISTINCT FROM l.category GROUP BY l.category, l.m)
SELECT *, 100.0 * (current_views - previous_views) / nullif(previous_views, 0) AS mom_growth_pct FROM s
