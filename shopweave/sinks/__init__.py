"""Idempotent writers for directories and catalog tables."""
