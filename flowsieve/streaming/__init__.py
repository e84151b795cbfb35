"""Structured Streaming jobs.

Each ``start_*`` function takes streaming DataFrames and an output directory, and returns the
running query; the matching ``read_*`` function returns the results written so far. Checkpoints are
stored in the output directory, so restarting a job on the same directory resumes it without losing
or duplicating rows. With ``drain=True`` a job processes all available input and then stops.

Late data is never dropped, so there are no watermarks. State is therefore limited to a few bytes
per flow and stored on disk in RocksDB. Only retraining reads flows from earlier batches.
"""
