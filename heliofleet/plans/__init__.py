"""Batch jobs that compose operators to read from a store, publish tables and return reports."""
