"""Preparing text for training language models: cleaning, deduplication, mixing, packing and scoring."""

import sys

from pyspark import cloudpickle

# Functions that run on executors travel with the job, so executors need no copy of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
