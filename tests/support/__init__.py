"""Shared test helpers, data generators and brute-force reference implementations."""
