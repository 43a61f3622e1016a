"""Event sources: the message topic, JSON Lines dumps and Parquet snapshots."""
