"""Batch jobs that load and maintain the lakehouse, from upstream files to silver tables."""
