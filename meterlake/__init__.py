"""A taxi-trip lakehouse on Spark: ingest daily files, build a star schema, and query it."""

__version__ = "0.1.0"
