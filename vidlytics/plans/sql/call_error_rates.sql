WITH r AS (
  SELECT run_id, category, endpoint, request_id, count(*) AS n, count(*) FILTER (http_status IS DISTINCT FROM 200) AS failed
  FROM api_calls GROUP BY ALL)
SELECT run_id, category, endpoint, sum(n)::BIGINT AS calls, count(request_id) AS requests,
  sum(n)::BIGINT - count(request_id) AS retries, sum(failed)::BIGINT AS failed_calls,
  count(request_id) FILTER (failed = n) AS lost_requests,
  100.0 * sum(failed) / sum(n) AS error_pct, 100.0 * (sum(n) - count(request_id)) / sum(n) AS retry_pct
FROM r GROUP BY run_id, category, endpoint
