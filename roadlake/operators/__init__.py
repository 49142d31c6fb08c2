"""DataFrame operators: decoding, deduplication, encoding, analytics, audits, reconciliation, tracks, catalog work,
upsert tables, compaction and learning."""
