"""Preparing text corpora for language-model training: language ID, de-duplication,
decontamination, secret and URL screening, token counts, token files, packing and sharding.

The functions of this package are sent to the executors by value with the tasks that
use them, so workers need only the third-party libraries, not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
