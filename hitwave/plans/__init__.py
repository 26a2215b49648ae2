"""The jobs: ingestion, table maintenance, models, reports and the refresh pipeline."""
