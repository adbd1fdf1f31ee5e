SELECT method, path, status, count(*) AS requests,
  count(*) FILTER (duration > 2000) AS slow_requests,
  avg(duration) AS mean_ms, max(duration) AS max_ms
FROM logged_requests
GROUP BY ALL
