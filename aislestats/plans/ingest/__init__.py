"""Event ingestion jobs for the raw export and redelivered daily shards."""
