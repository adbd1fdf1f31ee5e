SELECT vehicle_id, report_date, trips, earned::VARCHAR::DOUBLE AS earnings FROM exact_daily_revenue
