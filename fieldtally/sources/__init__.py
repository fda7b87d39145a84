"""I/O for CSV extracts and exports, Parquet tables, databases and scratch storage."""
