"""DataFrame operators grouped by data family."""
