"""Road-traffic feed ingestion, streaming jobs and analytics on Spark."""

__version__ = "0.1.0"
