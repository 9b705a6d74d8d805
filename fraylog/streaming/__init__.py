"""Structured Streaming flows: file ingest, stateless flattening, live counts, de-duplication, upserts."""
