"""Operators and jobs that prepare text corpora for training language models.

Each module holds one operator with its general interface and the job that applies it
to a folder of tables.  Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# The functions that run in tasks are shipped with each job, so executors don't need parcelkit on their Python path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
