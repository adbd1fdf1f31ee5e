SELECT method, path, le, count(*) FILTER (duration <= round(le::DOUBLE * 1000)) AS requests,
  count(*) AS total_requests, sum(duration) / 1000 AS total_seconds
FROM (
  SELECT *,
    unnest(string_split(
      '0.005 0.01 0.025 0.05 0.075 0.1 0.25 0.5 0.75 1.0 2.5 5.0 7.5 10.0 +Inf', ' ')) AS le
  FROM logged_requests
  WHERE duration IS NOT NULL
)
GROUP BY ALL
