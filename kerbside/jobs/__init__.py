"""Batch jobs that write to the warehouse and log their results. Each job is safe to rerun."""
