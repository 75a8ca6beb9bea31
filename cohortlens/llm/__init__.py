"""Operators that turn a text corpus into training data.

Each module holds one operator with its own interface and the query that runs
it over the tables of a data folder.  Spark partitions and shuffles the rows;
where an operator needs numpy, it works on Arrow batches inside the tasks.
"""

import sys

from pyspark import cloudpickle

# Tasks receive this package's functions with the job, so executors need no
# installed copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
