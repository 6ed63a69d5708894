"""Entry points for all jobs and reports, run on a data directory as `query(spark, sf_dir)`.

Queries never modify the data directory. Those that write use a fresh `Workspace`, so they can
safely test a job, including restarts, on a copy of production data. Constants ending in `_SQL`
are independent DuckDB reference implementations, which the tests compare with the Spark results.
"""
