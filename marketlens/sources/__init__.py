"""Raw table ingestion from Parquet, CSV, a database or nested extractor messages."""
