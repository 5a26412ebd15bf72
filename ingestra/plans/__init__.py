"""Multi-step jobs: the dataset that ingestion writes and the batch ingestion flow."""
