"""Web-traffic and mobile-network movement analytics on Apache Spark."""

__version__ = "0.1.0"
