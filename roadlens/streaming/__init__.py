"""Structured Streaming forms of the jobs.

Each job has a ``start_*`` function that returns the running
``StreamingQuery`` (for a long-lived deployment) and a ``run_*`` function
that processes what is available now, stops, and returns the result table.
Progress lives in checkpoint folders, so a restarted query resumes where it
stopped; sinks write one folder per micro-batch id, so a batch replayed after
a failure overwrites its own output instead of adding a copy.
"""
