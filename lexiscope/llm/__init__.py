"""Operators that turn a crawl of documents into training data for language models.

Their Python functions travel to the executors with each job, which therefore need no copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
