WITH c AS (
  SELECT category, channel_id, channel_name,
    CASE WHEN count(view_count) > 0 THEN (2 * sum(view_count)::HUGEINT * 100000000 + count(view_count))
                                         // (2 * count(view_count)) END AS m8
  FROM videos_cleaned GROUP BY 1, 2, 3),
k AS (SELECT category, sum(m8) AS s8, count(m8) AS k FROM c GROUP BY category)
SELECT c.category, c.channel_id, c.channel_name, c.m8::DOUBLE / 100000000 AS avg_channel_views,
       (k.s8::DOUBLE / 100000000) / k.k AS avg_category_views
FROM c JOIN k ON c.category IS NOT DISTINCT FROM k.category
WHERE c.m8 * k.k > k.s8
