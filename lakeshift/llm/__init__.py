"""Text corpus preparation for language-model training.

The operators take and return DataFrames; :mod:`lakeshift.llm.jobs` applies each to a data folder.
Nothing else in the library depends on this package. Its code is pickled by value and shipped with
each task, so executors need the third-party dependencies installed but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
