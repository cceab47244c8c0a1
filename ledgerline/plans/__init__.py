"""Composite jobs: bronze ingestion, silver and gold builds, the daily run."""
