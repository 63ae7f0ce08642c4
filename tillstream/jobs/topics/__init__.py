"""Raw topic jobs: message ingestion, validation and health monitoring."""
