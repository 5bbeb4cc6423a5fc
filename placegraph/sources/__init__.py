"""Readers and writers for input tables, lake layers, stored tables and file formats."""
