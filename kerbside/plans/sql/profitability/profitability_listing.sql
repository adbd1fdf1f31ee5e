SELECT row_number() OVER (ORDER BY report_date DESC, vehicle_id)::INT AS seq_no, *
FROM reconcile_all_days
QUALIFY seq_no <= 25
