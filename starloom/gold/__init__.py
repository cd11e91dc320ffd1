"""Gold-layer aggregates over the facts. Each `gold_` job overwrites the table of the same name."""
