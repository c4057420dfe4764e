"""Keyword sentiment over tables and streams of forum comments, built on PySpark."""

__version__ = "0.1.0"
