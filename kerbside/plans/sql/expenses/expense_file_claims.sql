SELECT f[1] AS expense_id, f[2] AS vehicle_id, try_cast(f[3] AS DOUBLE) AS fuel_cost,
  try_cast(f[4] AS DOUBLE) AS maintenance_cost, try_cast(f[5] AS DOUBLE) AS distance_covered,
  f[6] AS service_flag, f[7] AS expense_date, f[8] AS generated_at, file_name, line_no
FROM (
  SELECT *,
    regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1) AS written,
    list_transform(written,
      lambda w: nullif(if(w[1] = '"', replace(w[2:-2], '""', '"'), w), '')) AS f
  FROM expense_files
)
WHERE line_no <> 1 AND len(written) = 8 AND array_to_string(written, ',') = line_text
