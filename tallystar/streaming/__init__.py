"""Structured Streaming jobs that process incoming order lines.

Each job takes the input stream and a dedicated directory, and returns a writer that is ready to
start with the caller's choice of trigger. When restarted on the same directory, a job resumes with
exactly-once semantics. Results are independent of micro-batch boundaries.
"""
