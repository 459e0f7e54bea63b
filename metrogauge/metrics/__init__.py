"""The wage and permit series, the two pressure marts built on them, and their chart tables."""
