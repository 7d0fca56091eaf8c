"""Data ingestion: table directories, topics, raw files and cursor-based extraction."""
