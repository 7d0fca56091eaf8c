"""Storage layer: keyed Parquet tables, upserts, stored topics and the catalog."""
