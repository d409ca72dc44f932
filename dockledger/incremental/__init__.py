"""Incrementally loaded tables. All loads are idempotent."""
