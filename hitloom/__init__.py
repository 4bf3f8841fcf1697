"""Access-log and click-stream analytics on Apache Spark."""

__version__ = "0.1.0"
