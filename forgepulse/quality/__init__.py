"""Data quality checks: gaps, late events, duplicates, schema drift and table reconciliation."""
