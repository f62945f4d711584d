"""clusterframe: reproducible k-means and its diagnostics as Spark DataFrame jobs.

Every stage of a clustering run -- typed and validated points, seeds,
per-iteration assignments, cluster statistics, the history of the centers,
agreement with known labels and plot-ready data -- is a DataFrame.  All
per-row work runs on Spark; only the k cluster centers travel to the Spark
driver between iterations.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    # Python UDFs defined in this package are pickled with their code, so
    # executors can run them without the package being installed there.
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
