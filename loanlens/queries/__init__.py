"""Predefined queries that expose each analysis and job as a function of ``(spark, folder)``.

``folder`` is a read-only extract of the loan portfolio. Each job runs in a scratch warehouse under
the cluster's shared checkpoint directory, so it acts as a dry run and leaves existing data intact.
To use different parameters or your own warehouse, call the operators and jobs directly.

Where a result can be expressed in SQL, a ``*_SQL`` constant next to the function holds a DuckDB
reference query, written for clarity rather than performance. The tests compare the two results.
"""
