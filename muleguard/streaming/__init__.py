"""Incremental and streaming maintenance of account tables."""
