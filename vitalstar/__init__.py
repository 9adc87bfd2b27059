"""A PySpark warehouse for health facilities' monthly reports of maternal and newborn deaths."""

__version__ = "1.0.0"
