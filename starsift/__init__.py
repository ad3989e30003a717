"""Batch and streaming PySpark analysis of ratings, sentiment and keywords in business reviews."""

__version__ = "0.1.0"
