"""Event ingestion: archive files, the raw area, line parsing and Parquet datasets."""
