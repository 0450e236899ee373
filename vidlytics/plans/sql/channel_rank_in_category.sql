WITH g AS (SELECT category, channel_id, channel_name, CAST(sum(view_count) AS BIGINT) AS total_views
           FROM videos_cleaned GROUP BY 1, 2, 3)
SELECT *, CAST(rank() OVER (PARTITION BY category ORDER BY total_views DESC NULLS LAST) AS INTEGER) AS views_rank FROM g
