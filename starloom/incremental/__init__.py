"""Incremental updates to stored tables without a full rebuild.

Every operation is idempotent and safe to restart after an interruption.
"""
