"""Batch jobs, one module per domain: lazy transforms first, then the jobs that write the output."""
