"""Structured Streaming jobs that incrementally update output tables.

Each `start_...` function takes a streaming DataFrame and an output folder, which also holds the
checkpoint, and returns the running query. With an `interval` such as "1 minute" the query runs
until it is stopped; without one it processes the available data and terminates. Restarting with
the same folder resumes from the checkpoint.
"""
