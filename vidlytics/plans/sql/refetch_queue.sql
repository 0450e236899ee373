WITH items AS (SELECT endpoint, category, collected_at, run_id, seq, unnest(response.items).id AS id FROM api_log),
hits AS (SELECT CASE WHEN endpoint = 'search.list' THEN json_extract_string(id, '$.videoId') END AS video_id, * FROM items WHERE endpoint = 'search.list'),
firsts AS (SELECT video_id, arg_min({'c': category, 't': collected_at}, {'t': collected_at, 'r': run_id, 's': seq}) AS f FROM hits WHERE video_id <> '' GROUP BY video_id),
asked AS (SELECT request_id, http_status, unnest(requested_ids) AS video_id FROM api_calls WHERE endpoint = 'videos.list'),
a AS (SELECT video_id, count(DISTINCT request_id) AS requests, count(*) FILTER (http_status = 200) AS ok FROM asked GROUP BY video_id)
SELECT video_id, f.c AS category, f.t AS first_found, coalesce(requests, 0) AS requests,
  CASE WHEN coalesce(requests, 0) = 0 THEN 'not requested' WHEN ok > 0 THEN 'not returned' ELSE 'call failed' END AS reason
FROM firsts LEFT JOIN a USING (video_id)
WHERE NOT EXISTS (SELECT 1 FROM items i WHERE i.endpoint = 'videos.list' AND i.id = firsts.video_id)
