"""clickwise: clickstream and text analytics on Spark DataFrames and Structured Streaming.

Every operator is a plain function from DataFrame to DataFrame, so it composes with
``df.transform``. Jobs that read whole tables live in :mod:`clickwise.plans` and take
the folder holding the input tables as a parameter.
"""

import sys

from pyspark import cloudpickle

# Python functions of this package that run on executors (pandas UDFs, mapInPandas,
# applyInPandas, stateful processors) are shipped by value, so executors need no
# installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["functions", "operators", "plans", "sinks", "sources", "streaming"]
