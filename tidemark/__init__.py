"""Online migration of a document database on Spark: replicate, verify and monitor."""

__version__ = "0.1.0"
