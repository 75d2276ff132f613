"""Output layer: table definitions, data layout, crash-safe partition rewrites and file exports."""
