"""Purchase spend curation and forecasting on Apache Spark.

``functions`` contains column expressions, ``operators`` DataFrame transformations, ``models`` the
per-series models, ``sources`` readers and writers, and ``plans`` and ``streaming`` the runnable jobs.
``llm`` is a separate subpackage that prepares text corpora for training language models.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few functions that run in Python workers by value, so executors need NumPy and
# Arrow but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
