"""DataFrame operators over a snapshot of the operational tables."""
