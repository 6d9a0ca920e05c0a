"""Data quality reports on the sources and on rows that the jobs drop, deduplicate or correct."""
