"""Batch jobs that read input paths and write to an output directory.

Each job writes only to fixed subdirectories of its output directory and overwrites them on rerun,
including after an interrupted run. It returns its main result as persisted. ``inputs`` are Parquet
capture files or flat directories of such files.
"""
