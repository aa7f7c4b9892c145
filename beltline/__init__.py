"""Production telemetry on Spark: machine capacity, change ingestion and factory analytics."""

__version__ = "0.1.0"
