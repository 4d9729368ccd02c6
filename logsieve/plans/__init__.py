"""End-to-end jobs built from the operators: reads, ingestion and reports."""
