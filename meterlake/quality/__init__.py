"""Data quality checks for source deliveries, trip records and warehouse loads."""
