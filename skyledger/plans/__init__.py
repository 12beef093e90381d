"""Batch jobs that write to a warehouse: the four hourly stages and related maintenance jobs."""
