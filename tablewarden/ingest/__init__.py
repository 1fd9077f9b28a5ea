"""Exactly-once ingestion of JSON lines, with either a declared schema or schema evolution."""
