WITH p AS (SELECT regexp_replace(unnest(string_split(tags, ',')), '^[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS piece FROM videos_cleaned)
SELECT lower(piece) AS tag, count(*) AS tag_usage_count FROM p WHERE piece <> ''
GROUP BY 1 ORDER BY tag_usage_count DESC, tag LIMIT 5
