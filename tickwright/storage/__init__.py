"""Output storage: Parquet tables with idempotent writes, the catalog and connectors."""
