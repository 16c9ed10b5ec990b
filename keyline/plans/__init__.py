"""Batch jobs, one module per application area."""
