"""Structured Streaming forms of the pipeline's jobs.

Every job takes a streaming DataFrame (normally from ``read_stream_table``),
an output folder and a checkpoint folder, and returns the started
``StreamingQuery``. Restarting with the same checkpoint resumes where the
stream stopped; every sink is exactly-once or replaces only its own batch.
"""
