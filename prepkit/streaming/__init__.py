"""Structured Streaming versions of the incremental jobs.

Every builder returns a started ``StreamingQuery``; progress lives in the checkpoint folder
the caller names, so a stopped query resumes where it left off without losing or repeating
input. ``available_now=True`` processes what has arrived and stops, which suits scheduled
runs; otherwise the query keeps running with the given processing-time trigger.
"""
