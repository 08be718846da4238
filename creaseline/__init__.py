"""A ball-by-ball cricket data warehouse and reports, built on Apache Spark."""

__version__ = "0.1.0"
