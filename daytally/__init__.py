"""Turn raw customer transactions into trusted daily totals with Apache Spark."""

__version__ = "0.1.0"
