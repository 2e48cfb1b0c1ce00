"""tessera: batch and streaming data jobs written on the PySpark DataFrame API.

Subpackages:

* ``functions`` -- column expressions that parse raw text (tokens, log codes, click fields, JSON records).
* ``operators`` -- reusable DataFrame-to-DataFrame building blocks (ranking, joins, folds, sampling, metrics).
* ``sources`` -- readers and writers for files, catalog tables and JDBC databases.
* ``plans`` -- the jobs themselves: each reads its input tables and returns a result DataFrame.
* ``streaming`` -- Structured Streaming jobs over folders of arriving files.
"""

import sys

from pyspark import cloudpickle

# Python functions that the jobs hand to executors (user functions, per-partition and per-key functions) are
# shipped with their code, so executors run them without having this package installed or on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
