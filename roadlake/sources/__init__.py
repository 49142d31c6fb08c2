"""Where data comes from and goes: broker transports (Kafka or an offline Parquet log), input tables and the lake layout."""
