"""Batch jobs.

Each module has two layers. Transformations take and return DataFrames. Jobs take
`(spark, data_dir)`, read the fleet tables from that directory and return their result; jobs that
write output also take `out_dir`. Each package's `sql` module provides the DuckDB reference queries
that the tests compare job results against.
"""
