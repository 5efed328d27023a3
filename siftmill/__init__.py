"""Cleansing, change capture and reporting jobs for raw business data, on PySpark."""

__version__ = "0.1.0"
