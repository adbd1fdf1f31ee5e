SELECT * FROM reconciled_topic_events(expense_current := expense_ingest_stream)
