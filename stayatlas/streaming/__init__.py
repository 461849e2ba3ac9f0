"""Structured Streaming jobs that update tables incrementally.

Results are exact even with arbitrarily late data, and do not depend on micro-batch boundaries or
restarts.
"""
