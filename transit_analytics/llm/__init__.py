"""Preparation of text corpora for training language models.

Each module holds one operator over a table of documents; ``queries`` applies
them to the tables of a data folder.
"""

import sys

from pyspark import cloudpickle

# Functions that run on executors travel with their code, so workers need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
