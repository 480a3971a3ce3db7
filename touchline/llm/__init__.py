"""Operations that turn a raw document table into training data for language models.

Every operator takes a DataFrame of documents (an id column and a text column; other
columns are ignored or kept, never required) and returns a DataFrame.  ``queries`` applies
each operator to the ``documents`` table of a data folder.
"""

import sys

from pyspark import cloudpickle

# Functions that run in Python tasks travel with their jobs, so executors need no copy of
# this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
