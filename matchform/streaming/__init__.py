"""Structured Streaming jobs that incrementally update stored tables.

Arbitrarily late messages are accepted, so a watermark cannot be used to evict state. State is kept
in the stored tables rather than in executor memory, and each micro-batch writes only what changed.
"""
