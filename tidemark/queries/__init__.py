"""Predefined queries for every job, each a function taking ``(spark, sf_dir)``.

``sf_dir`` is a dataset directory, at any scale factor, containing a ``<table>.parquet`` for
each table in `tidemark.sources.tables`. The queries are configured in
`tidemark.queries.scenario`. Jobs that write output use a new scratch directory, and their result
is read back from there.
"""
