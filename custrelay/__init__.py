"""custrelay: customer-record movement as Spark DataFrame jobs.

Customer profiles travel from a synthetic-profile generator, through header CSV
exports, an HTTP delivery job and a JSON intake endpoint, into a store keyed by
``id`` and from there into a warehouse table.  This package expresses every
step, and the reports a data team runs over the logs those steps leave, as
plain functions over Spark DataFrames.

Layout:

* ``functions``  column expressions (JSON, text cleaning, ids, outcomes)
* ``sources``    CSV, keyed store, warehouse and HTTP edges
* ``operators``  table-level operators (ranking, intake, delivery, store, ...)
* ``plans``      jobs of ``(spark, tables_dir)`` that read the tables and
                 compose operators; these are what users run
* ``streaming``  Structured Streaming versions of the intake and delivery jobs
"""

__version__ = "0.1.0"


def _ship_with_tasks() -> None:
    """Pickle this package's functions by value when Spark ships them to Python workers.

    Worker-side helpers (Arrow batch functions, the HTTP transport) then run
    on executors whose Python path does not hold this package.
    """
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_with_tasks()
