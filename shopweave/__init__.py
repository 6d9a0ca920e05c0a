"""Spark jobs that turn raw customer and retail feeds into curated tables, reports and models."""

__version__ = "0.1.0"
