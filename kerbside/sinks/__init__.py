"""Output sinks: Parquet tables and snapshots, CSV exports and a relational database."""
