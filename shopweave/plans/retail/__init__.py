"""Retail pipeline: deduplicate and filter invoice lines, and compute line totals."""
