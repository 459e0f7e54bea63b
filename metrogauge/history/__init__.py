"""Change history and point-in-time queries for values, names and codes."""
