"""Structured Streaming forms of the ingestion, enrichment and counting jobs."""
