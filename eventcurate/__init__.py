"""eventcurate: curate and check raw event data with Spark.

Raw JSON-lines event files are parsed with a fixed schema, deduplicated per
file, published as partitioned Parquet and daily metrics, and checked with a
one-pass quality suite; control tables (manifest, audit log, check results,
run statistics) make every run safe to repeat.

* :mod:`eventcurate.plans.daily` -- the daily job (:func:`run_pipeline`)
* :mod:`eventcurate.plans` -- table-level jobs ``(spark, root) -> DataFrame``
* :mod:`eventcurate.operators` -- the ``DataFrame -> DataFrame`` operators
* :mod:`eventcurate.streaming.curation` -- the streaming forms of the job
"""

__version__ = "0.1.0"
