"""Table readers with declared schemas, ingestion with validation, and table storage."""
