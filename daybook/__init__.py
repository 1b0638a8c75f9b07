"""daybook: batch analytics and idempotent daily loads on Apache Spark.

The library is a set of ``DataFrame -> DataFrame`` functions and ``Column``
helpers built from native Spark expressions, plus jobs that compose them:

* ``daybook.plans.marketplace`` - marketplace click-stream: ingest, daily
  aggregates, rankings, price histogram and hourly sales.
* ``daybook.plans.charts`` - song rows: artist explode, yearly top-100
  charts, chart appearances and runs of consecutive years.
* ``daybook.plans.skew`` - a table with one hot key: samples, joins under
  several strategies and salted counts.
* ``daybook.plans.regions`` - regional daily call files: typed reads, per
  user counts, CSV slices and idempotent slice loads.
* ``daybook.plans.profile`` - row counts and stored sizes of tables.
* ``daybook.streaming`` - the same results kept current as input arrives.

They are built from ``daybook.functions`` (column helpers),
``daybook.operators`` (aggregates, windows, joins, sampling) and
``daybook.sources`` (scans, writers, JDBC loads, generators);
``daybook.session`` says where tables, checkpoints and staging data go, and
``python -m daybook`` runs any job from the command line.
"""

__version__ = "0.1.0"
