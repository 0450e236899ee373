WITH t AS (SELECT coalesce(sum(view_count), 0) AS top FROM (
             SELECT view_count FROM videos_cleaned WHERE view_count IS NOT NULL ORDER BY view_count DESC LIMIT 10)),
a AS (SELECT coalesce(sum(view_count), 0) AS total FROM videos_cleaned)
SELECT CAST(top AS BIGINT) AS top_views, CAST(total AS BIGINT) AS total_views,
       CASE WHEN total = 0 THEN 0.0 ELSE 100.0 * top::DOUBLE / total::DOUBLE END AS pct
FROM t, a
