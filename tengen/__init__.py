"""Batch and streaming analytics for collections of Go game records, built on PySpark."""

__version__ = "0.2.0"
