"""Readers and writers for input tables, delivered files, job outputs and staging tables."""
