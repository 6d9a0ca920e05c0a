"""Batch jobs that parse raw text (``ingest``) and build the customer and retail tables."""
