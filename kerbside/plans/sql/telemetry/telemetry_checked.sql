SELECT *,
  list_filter([
    if(trim(vehicle_id, ' ') <> '', NULL, 'vehicle_id'),
    if(event_timestamp IS NOT NULL, NULL, 'event_time'),
    if(lower(trim(status, ' ')) IN ('idle', 'enroute', 'on_trip'), NULL, 'status'),
    if(lat BETWEEN -90 AND 90, NULL, 'lat'),
    if(lon BETWEEN -180 AND 180, NULL, 'lon'),
    if(speed IS NULL OR (isfinite(speed) AND speed >= 0), NULL, 'speed'),
    if(fare IS NULL OR (isfinite(fare) AND fare >= 0), NULL, 'fare')
  ], lambda reason: reason IS NOT NULL) AS reasons
FROM (SELECT *, AS_INSTANT(event_time) AS event_timestamp FROM telemetry_raw)
