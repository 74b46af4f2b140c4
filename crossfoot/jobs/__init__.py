"""Built-in jobs for a marketplace seller's API and warehouse tables.

Each job takes ``(spark, data_dir)``, where ``data_dir`` contains ``<table>.parquet``, and returns a
DataFrame. Jobs that persist results also accept an ``output_dir`` and write to their own
subdirectory of it, defaulting to a new directory under ``spark.checkpoint.dir``. The SQL file next
to a job is an independent reference query for its expected result.
"""
