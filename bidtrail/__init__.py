"""Online-sale listings and bid histories on Apache Spark."""

__version__ = "0.3.0"
