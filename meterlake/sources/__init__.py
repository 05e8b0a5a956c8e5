"""Readers and writers for date partitions, file stores, catalog tables, CSV and databases."""
