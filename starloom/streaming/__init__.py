"""Structured Streaming jobs that process files as they arrive in a directory.

Each job stores its checkpoint alongside its tables, and batch processing is idempotent. Restarts
therefore neither lose nor duplicate data, and results do not depend on arrival order or batch
boundaries. Processed records are tracked in tables rather than in streaming state, so no watermark
is needed and late data is never dropped.
"""
