"""Event ingestion: publishing, decoding, validation and auditing."""
