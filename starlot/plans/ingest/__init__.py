"""Jobs that ingest source rows into the bronze layer."""
