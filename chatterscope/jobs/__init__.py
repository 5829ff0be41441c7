"""Batch jobs that write their results to a directory."""
