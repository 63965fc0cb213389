"""evflow: event-stream analytics on Spark.

Clickstream page views and unique visitors, windowed top-N rankings, window
and interval joins, payment reconciliation, late-data handling, keyed state
and timers, event-pattern detection and connectors, written as DataFrame
jobs that Catalyst plans and Spark executes.
"""

__version__ = "0.1.0"


def _ship_code_by_value() -> None:
    """Serialise this package's functions and classes by value when Spark
    sends them to Python workers, so executors run them without the
    package being installed there."""
    try:
        import sys

        from pyspark import cloudpickle
        cloudpickle.register_pickle_by_value(sys.modules[__name__])
    except Exception:
        pass


_ship_code_by_value()
