"""Input tables: declared schemas, readers and the badge-log ingest."""
