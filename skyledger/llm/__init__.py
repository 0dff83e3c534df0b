"""Text corpus preparation for language model training.

Operators either take a DataFrame of documents with ``doc_id`` (long) and ``text``, or are column expressions
over a text column. Other columns pass through unchanged, unless an operator adds a column of the same name.
Intermediate results are checkpointed to ``spark.checkpoint.dir``, so losing an executor only reruns its tasks.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's code by value so that executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
