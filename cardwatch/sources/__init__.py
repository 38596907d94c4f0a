"""Declared schemas, table readers, the validated ingest and storage helpers."""
