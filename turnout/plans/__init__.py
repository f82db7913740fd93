"""Batch jobs and reports, organized by subject area.

Each job is a DataFrame transformation, followed by an entry point `(spark, data_dir)` that runs it
on the tables in a data directory. The transformations expect the column names defined in
`sources.layouts` and the time columns added by `operators.times`. Each subject area's `sql` module
provides reference queries in plain DuckDB SQL, which the tests compare the job output against.
"""
