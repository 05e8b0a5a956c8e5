"""DataFrame operators that Spark does not provide, or that must handle heavily skewed keys."""
