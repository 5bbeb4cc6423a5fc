"""Tests for the placegraph package."""
