"""Data quality: rule suites, data contracts, record schemas, freshness, drift and promotion gates."""
