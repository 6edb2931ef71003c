"""Publish, ingest, cleanse and monitor feeds of JSON customer records on Apache Spark."""

__version__ = "0.1.0"
