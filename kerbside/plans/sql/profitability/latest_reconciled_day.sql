SELECT * FROM reconcile_all_days QUALIFY report_date = max(report_date) OVER ()
