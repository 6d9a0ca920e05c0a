"""The curated customer table: web transactions joined with engagement and loyalty data."""
