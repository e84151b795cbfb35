"""Named queries: each takes a session and a directory of standard tables, and returns a DataFrame.

A query that runs a whole job writes the job's outputs to a temporary directory under
``spark.checkpoint.dir``, which lasts until the application ends. To keep the outputs, run the job
directly. Each module has a ``<module>_sql`` counterpart with equivalent DuckDB SQL for the tests.
"""
