"""Readers with explicit schemas. Invalid records are quarantined with a reason."""
