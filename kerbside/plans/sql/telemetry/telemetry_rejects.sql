SELECT message_id, received_at, vehicle_id, reasons FROM telemetry_checked WHERE len(reasons) > 0
