"""orderdeck: analytics and change jobs for dine-in ordering data on Apache Spark."""

__version__ = "0.1.0"
