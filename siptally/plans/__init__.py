"""Predefined queries over a data directory.

Each public function takes ``(spark, data_dir)``, where ``data_dir`` contains the tables defined in
``sources.tables``, and returns a DataFrame. Queries that run a job with file output write to a new
directory under ``spark.checkpoint.dir`` and read the result back.

Queries that can be expressed in SQL are followed by a ``*_SQL`` constant. These DuckDB reference
queries favour readability over performance, and the tests compare each query to its reference.
"""
