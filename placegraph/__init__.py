"""Spark jobs and reports for festival shows, venues and nearby transport."""

__version__ = "0.1.0"
