"""Preparation of text corpora for language-model training.

Every operator takes and returns DataFrames; ``jobs`` holds the ready-made jobs
that run one operator over the tables of a folder.
"""

import sys

from pyspark import cloudpickle

# Functions that run on executors travel with their code, so only the driver needs this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
