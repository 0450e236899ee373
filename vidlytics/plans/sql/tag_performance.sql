WITH p AS (SELECT video_id, category, engagement_rate, view_count, rowid AS r, regexp_replace(unnest(string_split(tags, ',')), '^[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS piece
  FROM (SELECT *, row_number() OVER () AS rowid FROM videos_cleaned)),
t AS (SELECT DISTINCT r, category, engagement_rate, view_count, lower(piece) AS tag FROM p WHERE piece <> ''),
c AS (SELECT category, avg(engagement_rate) AS e, avg(view_count) AS v FROM videos_cleaned GROUP BY category)
SELECT t.category, tag, count(*) AS videos, avg(engagement_rate) AS avg_engagement_rate, avg(view_count) AS avg_views,
  avg(engagement_rate) / nullif(any_value(c.e), 0) AS engagement_lift, avg(view_count) / nullif(any_value(c.v), 0) AS views_lift
FROM t JOIN c ON c.category IS NOT DISTINCT FROM t.category GROUP BY t.category, tag
