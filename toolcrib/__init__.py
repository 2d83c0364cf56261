"""Toolcrib: price-book ingestion, a governed parts catalog and request matching on Apache Spark."""

__version__ = "0.1.0"
