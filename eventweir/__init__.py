"""Clean, store and analyse application events with PySpark."""

__version__ = "0.1.0"
