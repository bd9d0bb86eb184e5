"""Receivables and customer-outreach analytics on Spark DataFrames.

Subpackages:

- ``functions``: column expressions that clean phones, dates, amounts and
  identifiers, render message templates and build WhatsApp links.
- ``sources``: table readers, the ERP export scanners and change decoding.
- ``operators``: DataFrame-to-DataFrame steps (filters, joins, aggregates,
  keyed merges) grouped by business area.
- ``plans``: end-to-end jobs built from the operators, including one
  ``(spark, data_dir)`` entry point per named query in ``plans.jobs``.
- ``streaming``: Structured Streaming jobs that keep state current.
"""

__version__ = "0.1.0"


def _ship_with_closures() -> None:
    """Pickle this package's functions by value into Python tasks.

    Executors then run ``applyInPandas`` / ``mapInPandas`` code from this
    package without it being installed on the cluster nodes.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_with_closures()
