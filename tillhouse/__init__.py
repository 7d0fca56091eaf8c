"""Spark jobs for e-commerce data: data lake, warehouse, streaming, data quality and recommendations."""

__version__ = "0.1.0"
