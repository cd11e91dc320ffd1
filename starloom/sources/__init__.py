"""Table I/O: raw sources, databases and scratch storage."""
