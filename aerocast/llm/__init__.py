"""Operators that prepare text corpora for language-model training.

Functions of this package that run inside tasks are sent to the executors by value, so the
package only needs to be installed where the job is started.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
