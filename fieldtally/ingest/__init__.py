"""Clean and audit published disclosures and load them into the staging table."""
