"""Built-in jobs and reports, each a function that takes ``(spark, data_dir)``.

``data_dir`` holds the raw tables as ``<name>.parquet``. Queries write to a scratch warehouse under
``spark.checkpoint.dir``; use ``kerbside.plans`` and ``kerbside.streaming``, or the command line,
to persist the tables. Queries that can be expressed in SQL have an independent reference
implementation in ``sql/<name>.sql``, and the tests compare the two results.
"""
