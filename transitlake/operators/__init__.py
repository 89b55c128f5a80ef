"""DataFrame -> DataFrame transforms over messages, observations and positions.

Operators take DataFrames, not paths, so the same function serves batch jobs,
Structured Streaming queries and tests built from small in-memory rows.
"""
