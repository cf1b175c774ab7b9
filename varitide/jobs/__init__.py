"""Batch jobs that write results and run reports."""
