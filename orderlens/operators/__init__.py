"""DataFrame transforms. Each takes and returns DataFrames and runs no action."""
