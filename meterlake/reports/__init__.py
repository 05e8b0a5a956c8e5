"""Reports for analysts and dashboards. Each accepts either raw trips or the fact table.

Each report aggregates the trips first, then joins labels or applies window functions to the much
smaller result. This avoids data skew when one zone accounts for most of the trips.
"""
