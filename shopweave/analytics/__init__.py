"""Reports for dashboards and campaigns, built on the curated customer and retail tables."""
