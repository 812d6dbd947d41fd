"""Readers and writers for input tables, CSV directories, results documents and shared storage."""
