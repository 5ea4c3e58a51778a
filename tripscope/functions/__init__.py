"""Column expressions: strict text parsing, trip time arithmetic and planar geometry."""
