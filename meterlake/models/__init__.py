"""Models trained on lake data. Each is fitted on one DataFrame and can be applied to others."""
