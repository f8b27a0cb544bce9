"""Text corpus preparation for language model training: extract, filter, deduplicate, mix, pack and shard.

*Documents* are the rows of any DataFrame with an integer ``doc_id`` and a string ``text``. Operators that return
documents pass other columns through, but overwrite any that share a name with an output column. Operators scan
their input more than once, so pass a materialised table rather than an expensive or nondeterministic query.

Intermediate tables are written under ``spark.checkpoint.dir``, so losing an executor only reruns the current step.
Nothing else in Tillhouse imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
