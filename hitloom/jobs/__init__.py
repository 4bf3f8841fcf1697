"""ETL jobs: streaming ingestion, file conversions, backfills and index maintenance."""
