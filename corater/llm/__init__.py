"""Operators that prepare text corpora for language-model training.

Nothing else in the library imports this package. Each module holds one operator
and the query that applies it to a whole table.
"""

import sys

from pyspark import cloudpickle

# Functions that run inside tasks travel with the job, so executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
