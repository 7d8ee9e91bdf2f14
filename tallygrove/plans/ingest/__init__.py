"""CSV ingestion jobs."""
