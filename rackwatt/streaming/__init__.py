"""Structured Streaming versions of the jobs.

Each stream reads from a landing folder, stores its checkpoint and state under its output folder, and can be
restarted without losing or duplicating rows. For order-sensitive jobs, files must land in arrival sequence order.
"""
