"""Structured Streaming jobs: de-duplication, bucket rollups, point upserts and alerting."""
