"""Output sinks: Parquet catalog tables, SQL databases and file exports."""
