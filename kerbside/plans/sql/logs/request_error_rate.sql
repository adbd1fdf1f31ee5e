SELECT site, path, time_bucket(INTERVAL 5 MINUTE, ts) AS window_start, count(*) AS requests,
  count(*) FILTER (status >= 500) AS server_errors, requests / 300 AS requests_per_second,
  100 * server_errors / requests AS error_percent
FROM logged_requests
GROUP BY site, path, window_start
