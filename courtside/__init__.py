"""courtside: season statistics for a basketball league, built on Spark.

The package reads raw game-result and box-score deliveries from Parquet,
reshapes them into per-game team and player tables, aggregates season
tables, publishes them to the Spark catalog and answers reports over them.
Every job is a DataFrame plan; Catalyst and adaptive execution pick the
physical strategy.
"""

import sys

from pyspark import cloudpickle

# Python functions that run inside tasks (pandas UDFs, grouped solvers) are
# shipped with the task by value, so executors need no installed copy of
# this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
