"""Operators that prepare text for training language models: archives, filters, de-duplication and mixing.

Every operator takes DataFrames and reads only the columns it names, so extra
input columns, also ones named like a result column, do not matter.
"""

import sys

from pyspark import cloudpickle

# Python functions travel to the executors with their code, so the package need not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
