"""Predictive models built on the curated tables. Forecasts use only data before their cutoff."""
