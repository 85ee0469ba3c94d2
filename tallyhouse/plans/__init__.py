"""Batch jobs that compose operators and persist the resulting tables, models and reports."""
