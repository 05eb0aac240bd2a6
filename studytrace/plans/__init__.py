"""Job definitions. Each job is a function of ``(spark, data_dir)`` that returns a DataFrame.

``data_dir`` contains the tables defined in ``sources.tables``. Jobs that write output also accept
an ``output_dir`` (see ``sources.outputs``), which defaults to a new directory under
``spark.checkpoint.dir``. Where a job can be expressed in plain SQL, ``sql/<job>.sql`` holds a
DuckDB reference query that the tests validate the job against.
"""
