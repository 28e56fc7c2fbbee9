"""Daily market-data research on Apache Spark.

The pipeline cleans vendor bars into a panel, computes features without look-ahead bias, derives
portfolio weights, and produces ledgers and reports net of trading costs.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.3.0"

# Pickle by value so the NumPy helpers used in tasks are serialized with the job and executors
# don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
