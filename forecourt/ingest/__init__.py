"""Pre-load validation of deliveries and audited ingestion into the store."""
