WITH m AS (SELECT CAST(date_trunc('month', max(published_at)) AS DATE) AS ms FROM videos_cleaned),
s AS (SELECT ms,
        CAST(sum(view_count) FILTER (WHERE published_at >= ms AND published_at < ms + INTERVAL 1 MONTH) AS BIGINT) AS cur,
        CAST(sum(view_count) FILTER (WHERE published_at >= ms - INTERVAL 1 MONTH AND published_at < ms) AS BIGINT) AS prev
      FROM videos_cleaned, m GROUP BY ms)
SELECT ms AS month_start, cur AS current_views, prev AS previous_views,
       CASE WHEN prev IS NULL OR prev = 0 OR cur IS NULL THEN NULL ELSE 100.0 * (cur - prev) / prev::DOUBLE END
         AS mom_growth_pct
FROM s WHERE ms IS NOT NULL
