"""Preparation of language-model training data.

Each module holds one operator over DataFrames of documents, vectors, pages
or conversations; ``jobs`` applies them to a folder of tables.
"""

import sys

from pyspark import cloudpickle

# Functions travel to the executors with their code, so that the package need
# be installed on Spark's driver only.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
