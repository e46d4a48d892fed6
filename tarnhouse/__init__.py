"""Common lakehouse jobs built on plain PySpark."""

__version__ = "0.1.0"
