"""Batch jobs that move data through the lake: ingest, clean, transform and load."""
