WITH e AS (SELECT DISTINCT ON (run_id, seq) * FROM api_log WHERE endpoint = 'search.list'),
h AS (SELECT run_id, seq, category, unnest(generate_series(0, len(response.items) - 1)) AS pos, response.items AS items
      FROM e WHERE len(response.items) > 0),
i AS (SELECT run_id, seq, category, CAST(pos AS INTEGER) AS pos, json_extract_string(items[pos + 1].id, '$.videoId') AS video_id
      FROM h)
SELECT run_id, video_id, category, seq, pos FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id, video_id ORDER BY seq, pos) AS rn FROM i
  WHERE video_id IS NOT NULL AND video_id <> '') WHERE rn = 1
