"""Prepare text corpora for training language models.

Nothing else in the library depends on this package.
"""

from pyspark import cloudpickle

import starsift

# Pickle task code by value, so executors need numpy, pandas and pyarrow but not this library.
cloudpickle.register_pickle_by_value(starsift)
