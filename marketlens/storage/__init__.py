"""Storage layer: full-refresh tables, incremental tables and shared scratch storage."""
