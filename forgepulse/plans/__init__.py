"""Multi-step jobs that ingest archives into the warehouse: loads, reloads and merges."""
