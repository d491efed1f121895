"""Text corpus preprocessing for language model training. See the README in this directory.

The rest of the library doesn't import this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
