"""Utilities for reading input tables and publishing job outputs."""
