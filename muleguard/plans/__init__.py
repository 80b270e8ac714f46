"""Runnable jobs and end-to-end pipelines over stored tables."""
