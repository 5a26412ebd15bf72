"""Per-step DataFrame operators of the ingestion job."""
