WITH d AS (SELECT CAST(published_at AS DATE) AS published_date, count(*) AS videos_per_day
           FROM videos_cleaned WHERE published_at IS NOT NULL GROUP BY 1)
SELECT published_date, videos_per_day,
  CAST(sum(videos_per_day) OVER (ORDER BY published_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT)
    AS running_total_videos
FROM d
